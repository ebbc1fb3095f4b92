SELECT edition_id, row_no, cell(cnae_secao) AS cnae_secao, cell(cnae_divisao) AS cnae_divisao,
    cell(cnae_grupo) AS cnae_grupo, cell(cnae_grupo_descr) AS cnae_grupo_descr,
    cell(cnae_classe) AS cnae_classe, cell(cnae_subclasse) AS cnae_subclasse,
    cell(cnae_subclasse_descr) AS cnae_subclasse_descr
FROM raw_wide
