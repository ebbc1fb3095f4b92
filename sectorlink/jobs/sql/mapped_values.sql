SELECT edition_id, target, cnae AS origin, list(DISTINCT value ORDER BY value) AS listed
FROM (
    SELECT edition_id, 'scnt' AS target, cnae, scnt_ativ AS value FROM accounts_mapping
    UNION ALL SELECT edition_id, 'isic', cnae, isic FROM industry_bridge
    UNION ALL SELECT edition_id, 'ocde', cnae_grupo, ocde_class FROM intensity_by_group)
WHERE cnae <> '' AND value <> ''
GROUP BY ALL
