WITH rated AS (
    SELECT DISTINCT edition_id, isic, ocde_class FROM ratings WHERE ocde_class IS NOT NULL
)
SELECT p.edition_id, row_no, ncm, p.isic, g.ocde_class AS by_isic_grupo,
    d.ocde_class AS by_isic_divisao, coalesce(g.ocde_class, d.ocde_class) AS ocde_class
FROM product_mapping p
LEFT JOIN rated g ON g.edition_id = p.edition_id AND g.isic = p.isic[:3] AND length(g.isic) = 3
LEFT JOIN rated d ON d.edition_id = p.edition_id AND d.isic = p.isic[:2] AND length(d.isic) = 2
