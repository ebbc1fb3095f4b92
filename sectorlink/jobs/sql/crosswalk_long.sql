SELECT t.edition_id, t.cnae, t.cnae_descr, scnt_ativ, scnt_ativ_descr, scnt_ativ_obs, isic,
    isic_divisao, isic_grupo, isic_classe, isic_descr, isic_obs, ocde_class
FROM taxonomy_long t
LEFT JOIN accounts_mapping a ON a.edition_id = t.edition_id AND a.cnae IS NOT DISTINCT FROM t.cnae
LEFT JOIN industry_bridge b ON b.edition_id = t.edition_id AND b.cnae IS NOT DISTINCT FROM t.cnae
LEFT JOIN intensity_by_group g
    ON g.edition_id = t.edition_id AND g.cnae_grupo IS NOT DISTINCT FROM t.cnae
