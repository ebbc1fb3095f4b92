SELECT r.ref_year, ocde_class, payroll_cents / r.employees AS pay
FROM register r JOIN classify_filings USING (filing_id)
WHERE r.employees > 0 AND payroll_cents IS NOT NULL
