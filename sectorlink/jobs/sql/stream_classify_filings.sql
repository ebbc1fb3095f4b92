SELECT establishment_id, ref_year, filing_id, edition_id, cnae, ocde_class, decided_by
FROM classify_filings QUALIFY ref_year = max(ref_year) OVER (PARTITION BY establishment_id)
