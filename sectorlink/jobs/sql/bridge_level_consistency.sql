SELECT edition_id, length(cnae)::INTEGER AS code_length, isic, cnae,
    coalesce(n, 0) AS n_class_edges,
    CASE WHEN n IS NULL THEN 'stated_only' WHEN n_rows IS NULL THEN 'implied_only'
        ELSE 'both' END AS finding
FROM (
    SELECT edition_id, isic[:width] AS isic, cnae[:width] AS cnae, count(*) AS n
    FROM distinct_edges, unnest([2, 3]) AS levels (width)
    WHERE length(isic) = 4 AND length(cnae) = 5 GROUP BY ALL)
FULL JOIN (
    SELECT * FROM distinct_edges WHERE length(isic) = length(cnae) AND length(cnae) IN (2, 3)
) USING (edition_id, isic, cnae)
