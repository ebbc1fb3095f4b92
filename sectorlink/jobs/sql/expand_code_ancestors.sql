SELECT *,
    CASE length(cnae) WHEN 2 THEN 'divisao' WHEN 3 THEN 'grupo' WHEN 4 THEN 'classe'
        WHEN 5 THEN 'classe' WHEN 7 THEN 'subclasse' END AS code_level,
    CASE WHEN length(cnae) >= 2 THEN cnae[:2] END AS cnae_divisao,
    CASE WHEN length(cnae) >= 3 THEN cnae[:3] END AS cnae_grupo,
    CASE WHEN length(cnae) >= 4 THEN cnae[:4] END AS cnae_classe
FROM (SELECT filing_id, digits(cnae) AS cnae FROM filings)
