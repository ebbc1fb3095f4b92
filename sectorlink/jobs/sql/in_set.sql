SELECT filing_id, if(length(code(cnae)) >= 2, code(cnae)[:2], NULL) AS cnae_divisao,
    coalesce(cnae_divisao IN ('85', '86', '87'), false) AS split_by_ownership
FROM filings
