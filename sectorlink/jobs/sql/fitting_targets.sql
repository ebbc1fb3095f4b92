SELECT edition_id, isic, cnae, payroll::DOUBLE AS payroll, exports::DOUBLE AS exports
FROM distinct_edges
JOIN (
    SELECT edition_id, cnae[:5] AS cnae, sum(payroll_cents) AS payroll FROM register GROUP BY ALL
) USING (edition_id, cnae)
JOIN (
    SELECT edition_id, isic, sum(exported) AS exports FROM accepted_lines GROUP BY ALL
) USING (edition_id, isic)
WHERE length(cnae) = 5 AND payroll > 0 AND exports > 0
