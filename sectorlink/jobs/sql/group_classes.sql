SELECT edition_id, cnae_grupo, count(DISTINCT ocde_class) AS n_classes,
    if(count(DISTINCT ocde_class) = 1, min(ocde_class), NULL) AS ocde_class,
    count(regra_tipica_grupo) > 0 AS by_group, count(regra_tipica_divisao) > 0 AS by_division
FROM intensity_by_group GROUP BY edition_id, cnae_grupo
