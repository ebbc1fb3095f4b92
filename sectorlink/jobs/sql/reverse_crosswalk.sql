SELECT edition_id, isic, count(DISTINCT cnae) AS n_cnae,
    string_agg(DISTINCT cnae, ' + ' ORDER BY cnae) AS cnae_list,
    string_agg(DISTINCT scnt_ativ, ' + ' ORDER BY scnt_ativ) AS scnt_list,
    string_agg(DISTINCT ocde_class, ' + ' ORDER BY ocde_class) AS ocde_list
FROM crosswalk_long WHERE isic IS NOT NULL AND cnae IS NOT NULL GROUP BY ALL
