SELECT ref_year, isic, sum(1 / k) AS establishments, sum(coalesce(employees, 0) / k) AS employees,
    count(*) FILTER (k > 1) AS n_split
FROM (
    SELECT ref_year, employees, greatest(len(isic_codes), 1) AS k,
        unnest(if(isic_codes = [], [NULL], isic_codes)) AS isic
    FROM harmonize_filings JOIN register USING (establishment_id, ref_year))
GROUP BY ALL
