SELECT filing_id, digits(cnae) AS cnae, replace(cnae_secundaria, '*', '') AS cnae_secundaria
FROM filings
