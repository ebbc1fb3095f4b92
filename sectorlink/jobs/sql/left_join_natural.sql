SELECT f.*, cnae_descr
FROM (SELECT filing_id, code(cnae) AS cnae, edition_id FROM filings) f
NATURAL LEFT JOIN taxonomy_long
