SELECT later.ref_year, earlier.ocde_class AS from_class, later.ocde_class AS to_class,
    later.cnae IS DISTINCT FROM earlier.cnae AS code_changed,
    later.edition_id IS DISTINCT FROM earlier.edition_id AS edition_changed,
    count(*) AS n_establishments, coalesce(sum(later.employees), 0)::BIGINT AS employees
FROM classify_filings later
JOIN classify_filings earlier
    ON earlier.establishment_id = later.establishment_id AND earlier.ref_year = later.ref_year - 1
GROUP BY ALL
