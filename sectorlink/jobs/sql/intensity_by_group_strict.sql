WITH typical AS (
    SELECT * FROM (
        SELECT DISTINCT edition_id, isic, cnae, ocde_class FROM intensity_edges
        WHERE isic IS NOT NULL AND cnae IS NOT NULL AND ocde_class IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY edition_id, isic) = 1
        AND count(*) OVER (PARTITION BY edition_id, cnae) = 1
), spine AS (
    SELECT edition_id, cnae_grupo, arg_min(rule_label, rule_no) AS by_hand
    FROM taxonomy_wide LEFT JOIN label_rules ON rule_list = 'regra_atipica'
        AND list_contains(codes, if(length(codes[1]) = 3, cnae_grupo, cnae_grupo[:2]))
    WHERE cnae_secao = 'C' AND cnae_grupo IS NOT NULL
    GROUP BY ALL
)
SELECT s.edition_id, cnae_grupo, coalesce(own.ocde_class, parent.ocde_class, by_hand) AS ocde_class,
    CASE WHEN own.cnae IS NOT NULL THEN 'group' WHEN parent.cnae IS NOT NULL THEN 'division'
        WHEN by_hand IS NOT NULL THEN 'exception' ELSE 'unclassified' END AS decided_by
FROM spine s
LEFT JOIN typical own ON own.edition_id = s.edition_id AND own.cnae = cnae_grupo
LEFT JOIN typical parent ON parent.edition_id = s.edition_id AND parent.cnae = cnae_grupo[:2]
