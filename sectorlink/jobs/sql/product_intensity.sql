WITH products AS (
    SELECT edition_id, ncm, count(DISTINCT isic) AS n_isic,
        if(count(DISTINCT isic) = 1, min(isic), NULL) AS isic
    FROM product_mapping WHERE ncm IS NOT NULL GROUP BY edition_id, ncm
), rated AS (
    SELECT edition_id, isic AS rated_isic,
        if(count(DISTINCT ocde_class) = 1, min(ocde_class), NULL) AS ocde_class
    FROM ratings WHERE isic IS NOT NULL AND ocde_class IS NOT NULL GROUP BY edition_id, isic
)
SELECT p.*, rated_isic, ocde_class
FROM products p LEFT JOIN rated r ON r.edition_id = p.edition_id AND starts_with(isic, rated_isic)
QUALIFY row_number() OVER (PARTITION BY p.edition_id, ncm ORDER BY length(rated_isic) DESC) = 1
