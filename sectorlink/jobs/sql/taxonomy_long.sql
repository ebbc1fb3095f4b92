SELECT edition_id, row_no, digits(typed_code) AS cnae, sentences(descr) AS cnae_descr
FROM (SELECT *, cell(cnae) AS typed_code, cell(descr_cnae) AS descr FROM raw_long)
