WITH corrected AS (
    SELECT edition_id, cnae, isic
    FROM industry_bridge ANTI JOIN deciding_edits USING (edition_id, cnae, isic)
    UNION ALL SELECT edition_id, cnae, isic FROM deciding_edits WHERE edit_kind = 'put'
), edges AS (
    SELECT edition_id, cnae, ocde_class, count(*) OVER (PARTITION BY edition_id, cnae) = 1
        AND count(*) OVER (PARTITION BY edition_id, isic) = 1 AS typical
    FROM ratings LEFT JOIN corrected USING (edition_id, isic)
), sides AS (
    SELECT edition_id, cnae_grupo, ocde_class AS earlier, NULL AS later FROM intensity_by_group
    UNION ALL
    SELECT g.edition_id, cnae_grupo, NULL,
        coalesce(own.ocde_class, parent.ocde_class, regra_atipica)
    FROM labelled_groups g
    LEFT JOIN edges own ON own.edition_id = g.edition_id AND own.cnae = cnae_grupo
    LEFT JOIN edges parent ON parent.edition_id = g.edition_id AND parent.typical
        AND parent.cnae IS NOT DISTINCT FROM cnae_divisao
)
SELECT edition_id, cnae_grupo, list_sort(list_distinct(list(earlier))) AS classes_before,
    list_sort(list_distinct(list(later))) AS classes_after
FROM sides WHERE cnae_grupo IS NOT NULL
GROUP BY edition_id, cnae_grupo HAVING classes_before <> classes_after
