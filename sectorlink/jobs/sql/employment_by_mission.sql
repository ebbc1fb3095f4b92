WITH declared AS (
    SELECT filing_id, edition_id, cnae AS typed, true AS main FROM register
    UNION ALL
    SELECT filing_id, edition_id, unnest(string_split(cnae_secundaria, '+')), false FROM register
), reached AS (
    SELECT filing_id, missao, bool_or(main) AS main
    FROM (SELECT *, code(typed) AS own FROM declared) d
    JOIN (SELECT *, code(cnae) AS prefix FROM mission_mapping) m
        ON m.edition_id = d.edition_id AND starts_with(own, prefix)
    WHERE missao IS NOT NULL GROUP BY ALL
)
SELECT ref_year, missao,
    count(*) FILTER (main) AS n_main, count(*) FILTER (NOT main) AS n_secondary,
    coalesce(sum(employees) FILTER (main), 0)::BIGINT AS employees_main,
    coalesce(sum(employees) FILTER (NOT main), 0)::BIGINT AS employees_secondary
FROM reached JOIN register USING (filing_id) GROUP BY ALL
