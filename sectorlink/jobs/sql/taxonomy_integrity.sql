WITH wide AS (SELECT *, cnae_subclasse AS cnae FROM taxonomy_wide WHERE cnae_subclasse IS NOT NULL)
SELECT edition_id, cnae, 'repeated_long' AS issue
FROM taxonomy_long WHERE cnae <> '' GROUP BY ALL HAVING count(*) > 1
UNION SELECT edition_id, cnae, 'repeated_wide' FROM wide GROUP BY ALL HAVING count(*) > 1
UNION SELECT c.edition_id, c.cnae, 'missing_parent'
FROM listed_codes c
ANTI JOIN listed_codes p ON p.edition_id = c.edition_id
    AND p.cnae = left(c.cnae, CASE length(c.cnae) WHEN 3 THEN 2 WHEN 5 THEN 3 ELSE 5 END)
WHERE length(c.cnae) IN (3, 5, 7)
UNION SELECT edition_id, cnae, 'only_long'
FROM listed_codes ANTI JOIN wide USING (edition_id, cnae) WHERE length(cnae) = 7
UNION SELECT edition_id, cnae, 'only_wide' FROM wide ANTI JOIN listed_codes USING (edition_id, cnae)
UNION SELECT edition_id, cnae, 'broken_path' FROM wide
WHERE cnae_divisao IS DISTINCT FROM cnae[:2] OR cnae_grupo IS DISTINCT FROM cnae[:3]
    OR cnae_classe IS DISTINCT FROM cnae[:5]
