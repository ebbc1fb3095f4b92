SELECT filing_id, nullif(cnae, '') AS cnae FROM filings
