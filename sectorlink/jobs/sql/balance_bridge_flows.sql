WITH RECURSIVE fitted AS (
    SELECT *, 1::DOUBLE AS value, 0 AS sweep FROM fitting_targets
    UNION ALL
    SELECT * REPLACE (
        value * exports / sum(value) OVER (PARTITION BY edition_id, isic) AS value,
        sweep + 1 AS sweep)
    FROM (
        SELECT * REPLACE (
            value * payroll / sum(value) OVER (PARTITION BY edition_id, cnae) AS value)
        FROM fitted WHERE sweep < 10)
)
SELECT edition_id, isic, cnae, value AS export_cents FROM fitted WHERE sweep = 10
