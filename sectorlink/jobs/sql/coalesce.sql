SELECT edition_id, row_no, coalesce(cnae_subclasse, cnae_classe, cnae_grupo, cnae_divisao) AS cnae
FROM taxonomy_wide
