SELECT g.edition_id, g.cnae_divisao, g.cnae_grupo, g.cnae_grupo_descr,
    own.ocde_class AS regra_tipica_grupo, parent.ocde_class AS regra_tipica_divisao,
    g.regra_atipica, coalesce(own.ocde_class, parent.ocde_class, g.regra_atipica) AS ocde_class,
    a.alias_1, a.alias_2
FROM labelled_groups g
LEFT JOIN intensity_edges own
    ON own.edition_id = g.edition_id AND own.cnae IS NOT DISTINCT FROM g.cnae_grupo
LEFT JOIN intensity_edges parent
    ON parent.edition_id = g.edition_id AND parent.cnae IS NOT DISTINCT FROM g.cnae_divisao
    AND parent.status = 'típica'
LEFT JOIN sector_aliases a
    ON a.edition_id = g.edition_id AND a.cnae_grupo IS NOT DISTINCT FROM g.cnae_grupo
