SELECT *,
    employees / nullif(sum(employees) OVER (PARTITION BY ref_year, state_code), 0) AS employee_share
FROM (
    SELECT r.ref_year, state_code, ocde_class, count(*) AS n_establishments,
        coalesce(sum(r.employees), 0)::BIGINT AS employees,
        coalesce(sum(payroll_cents), 0)::BIGINT AS payroll_cents
    FROM register r JOIN classify_filings USING (filing_id) GROUP BY ALL)
