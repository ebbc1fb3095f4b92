SELECT row_number() OVER (ORDER BY co_ncm NULLS LAST, line_id) AS sort_pos, co_ncm, line_id
FROM trade_lines
