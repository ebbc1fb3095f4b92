SELECT w.edition_id, row_no, w.cnae_grupo, cnae_subclasse, coalesce(n_classes, 0) AS n_classes,
    ocde_class, alias_1, alias_2
FROM (SELECT *, if(cnae_secao = 'C', cnae_grupo, NULL) AS sought FROM taxonomy_wide) w
LEFT JOIN group_classes g ON g.edition_id = w.edition_id AND g.cnae_grupo = sought
LEFT JOIN (SELECT DISTINCT cnae_divisao, cnae_grupo, alias_1, alias_2 FROM sector_aliases) a
    ON a.cnae_grupo = sought AND a.cnae_divisao IS NOT DISTINCT FROM w.cnae_divisao
