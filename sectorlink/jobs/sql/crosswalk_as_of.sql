WITH decided AS (
    SELECT * FROM valid_edits WHERE epoch(edited_at) <= epoch(TIMESTAMP '2023-01-01')
    QUALIFY row_number() OVER (
        PARTITION BY edition_id, cnae, isic ORDER BY edited_at DESC, edit_id DESC) = 1
), titles AS (
    SELECT edition_id, isic, isic_descr FROM industry_bridge
    QUALIFY row_number() OVER (PARTITION BY edition_id, isic ORDER BY row_no) = 1
), corrected AS (
    SELECT edition_id, cnae, isic, isic_descr, isic_obs
    FROM industry_bridge ANTI JOIN decided USING (edition_id, cnae, isic)
    UNION ALL
    SELECT edition_id, cnae, isic, isic_descr, isic_obs
    FROM decided LEFT JOIN titles USING (edition_id, isic) WHERE edit_kind = 'put'
), edges AS (
    SELECT edition_id, cnae, ocde_class, count(*) OVER (PARTITION BY edition_id, cnae) = 1
        AND count(*) OVER (PARTITION BY edition_id, isic) = 1 AS typical
    FROM ratings LEFT JOIN corrected USING (edition_id, isic)
), classified AS (
    SELECT g.edition_id, g.cnae_grupo,
        coalesce(own.ocde_class, parent.ocde_class, regra_atipica) AS ocde_class
    FROM labelled_groups g
    LEFT JOIN edges own
        ON own.edition_id = g.edition_id AND own.cnae IS NOT DISTINCT FROM g.cnae_grupo
    LEFT JOIN edges parent ON parent.edition_id = g.edition_id AND parent.typical
        AND parent.cnae IS NOT DISTINCT FROM g.cnae_divisao
    LEFT JOIN sector_aliases a
        ON a.edition_id = g.edition_id AND a.cnae_grupo IS NOT DISTINCT FROM g.cnae_grupo
)
SELECT t.edition_id, t.cnae, t.cnae_descr, scnt_ativ, scnt_ativ_descr, scnt_ativ_obs, isic,
    CASE WHEN length(isic) >= 2 THEN isic[:2] END AS isic_divisao,
    CASE WHEN length(isic) >= 3 THEN isic[:3] END AS isic_grupo,
    CASE WHEN length(isic) >= 4 THEN isic[:4] END AS isic_classe,
    isic_descr, isic_obs, ocde_class
FROM taxonomy_long t
LEFT JOIN accounts_mapping a ON a.edition_id = t.edition_id AND a.cnae IS NOT DISTINCT FROM t.cnae
LEFT JOIN corrected b ON b.edition_id = t.edition_id AND b.cnae IS NOT DISTINCT FROM t.cnae
LEFT JOIN classified g ON g.edition_id = t.edition_id AND g.cnae_grupo IS NOT DISTINCT FROM t.cnae
