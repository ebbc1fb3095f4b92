SELECT *, count(DISTINCT cnae) OVER (PARTITION BY edition_id, ncm) AS n_cnae
FROM (
    SELECT DISTINCT p.edition_id, ncm, p.isic, b.cnae, missao
    FROM product_mapping p
    LEFT JOIN distinct_edges b ON b.edition_id = p.edition_id AND b.isic = p.isic
    LEFT JOIN (SELECT edition_id, code(cnae) AS prefix, missao FROM mission_mapping) m
        ON m.edition_id = p.edition_id AND starts_with(b.cnae, prefix) AND missao IS NOT NULL
    WHERE ncm IS NOT NULL)
