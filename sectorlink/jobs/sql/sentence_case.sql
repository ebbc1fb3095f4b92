SELECT edition_id, row_no, sentences(cnae_subclasse_descr) AS cnae_subclasse_descr
FROM taxonomy_wide
