SELECT *, if(sum(employees) OVER same = 0, 1 / count(*) OVER same,
    employees / sum(employees) OVER same) AS weight
FROM (
    SELECT e.edition_id, isic, e.cnae, coalesce(sum(employees), 0)::BIGINT AS employees
    FROM distinct_edges e
    LEFT JOIN register r ON r.edition_id = e.edition_id AND starts_with(r.cnae, e.cnae)
    GROUP BY ALL)
WINDOW same AS (PARTITION BY edition_id, isic)
