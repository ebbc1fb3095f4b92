SELECT g.*, count(filing_id) AS n_filings, coalesce(sum(employees), 0)::BIGINT AS employees
FROM (
    SELECT edition_id, cnae_grupo, list_sort(list_distinct(flatten(
            list([regra_tipica_grupo, regra_tipica_divisao, regra_atipica])))) AS candidates,
        list_sort(list_distinct(list(ocde_class))) AS winners
    FROM intensity_by_group WHERE cnae_grupo IS NOT NULL GROUP BY ALL) g
LEFT JOIN register r
    ON r.edition_id = g.edition_id AND length(cnae) >= 3 AND cnae[:3] = cnae_grupo
WHERE len(candidates) > 1
GROUP BY ALL
