SELECT edition_id, row_no, cnae_subclasse, cnae_subclasse_descr, cnae_secao, cnae_divisao,
    cnae_grupo, cnae_grupo_descr, cnae_classe
FROM raw_wide
