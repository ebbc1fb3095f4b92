SELECT *, if(n_sources > 1, 'n', '1') || ':' || if(n_targets > 1, 'n', '1') AS cardinality,
    if(n_sources + n_targets = 2, 'típica', 'não típica') AS status
FROM (
    SELECT *, count(*) OVER (PARTITION BY edition_id, ncm) AS n_targets,
        count(*) OVER (PARTITION BY edition_id, isic) AS n_sources
    FROM (
        SELECT DISTINCT edition_id, ncm, isic FROM product_mapping
        WHERE ncm IS NOT NULL AND isic IS NOT NULL))
