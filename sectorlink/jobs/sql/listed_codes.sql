SELECT edition_id, cnae, cnae_descr, row_no
FROM taxonomy_long
WHERE cnae <> ''
QUALIFY row_number() OVER (PARTITION BY edition_id, cnae ORDER BY row_no) = 1
