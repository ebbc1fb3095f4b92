SELECT *, if(length(co_ncm) >= 4, co_ncm[:4], NULL) AS heading,
    if(length(co_ncm) >= 2, co_ncm[:2], NULL) AS chapter
FROM (SELECT line_id, code(co_ncm) AS co_ncm FROM trade_lines)
