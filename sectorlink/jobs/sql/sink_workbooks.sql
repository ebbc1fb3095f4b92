SELECT filing_id, ref_year, establishment_id, cnae, ocde_class, alias_1, employees
FROM classify_filings
