SELECT edition_id, row_no AS header_row_no, [slug(c1), slug(c2), slug(c3), slug(c4)] AS names
FROM raw_accounts
WHERE row_no > 2 AND coalesce(cell(c1), cell(c2), cell(c3), cell(c4)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edition_id ORDER BY row_no) = 1
