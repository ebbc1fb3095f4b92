WITH RECURSIVE neighbours AS (
    SELECT DISTINCT edition_id, a.cnae, b.cnae AS other
    FROM distinct_edges a JOIN distinct_edges b USING (edition_id, isic)
), reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.edition_id, r.cnae, n.other
    FROM reachable r JOIN neighbours n ON n.edition_id = r.edition_id AND n.cnae = r.other
)
SELECT edition_id, isic, cnae, block_cnae, count(DISTINCT cnae) OVER block AS n_cnae,
    count(DISTINCT isic) OVER block AS n_isic
FROM distinct_edges
JOIN (SELECT edition_id, cnae, min(other) AS block_cnae FROM reachable GROUP BY ALL)
    USING (edition_id, cnae)
WINDOW block AS (PARTITION BY edition_id, block_cnae)
