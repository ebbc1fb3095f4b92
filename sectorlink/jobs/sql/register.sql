SELECT establishment_id, ref_year, filing_id, edition_id, code(cnae) AS cnae, ownership, state_code,
    if(employees < 0, NULL, employees) AS employees,
    if(payroll_cents < 0, NULL, payroll_cents) AS payroll_cents,
    count(DISTINCT filing_id) OVER (PARTITION BY establishment_id, ref_year) AS n_filings,
    cnae_secundaria
FROM filings
QUALIFY row_number() OVER (
    PARTITION BY establishment_id, ref_year ORDER BY filed_at DESC, filing_id DESC) = 1
