SELECT edition_id, ref_year, cnae, cnae_descr, n_establishments, employees, payroll_cents
FROM (
    SELECT edition_id, ref_year, coalesce(left(cnae, width), '') AS cnae,
        count(*) AS n_establishments, coalesce(sum(employees), 0)::BIGINT AS employees,
        coalesce(sum(payroll_cents), 0)::BIGINT AS payroll_cents
    FROM register, unnest([0, 2, 3, 5, 7]) AS levels (width)
    WHERE width <= coalesce(length(cnae), 0)
    GROUP BY ALL)
LEFT JOIN listed_codes USING (edition_id, cnae)
