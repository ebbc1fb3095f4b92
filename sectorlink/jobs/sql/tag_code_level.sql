SELECT *, if(length(cnae) = 2, cnae, NULL) AS cnae_divisao,
    if(length(cnae) = 3, cnae, NULL) AS cnae_grupo, if(length(cnae) = 5, cnae, NULL) AS cnae_classe,
    if(length(cnae) = 7, cnae, NULL) AS cnae_subclasse
FROM (SELECT filing_id, code(cnae) AS cnae FROM filings)
