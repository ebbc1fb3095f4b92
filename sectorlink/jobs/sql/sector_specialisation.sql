SELECT *,
    (employees / sum(employees) OVER (PARTITION BY ref_year, state_code))
        / (sum(employees) OVER (PARTITION BY ref_year, alias_1)
            / sum(employees) OVER (PARTITION BY ref_year)) AS location_quotient,
    row_number() OVER (
        PARTITION BY ref_year, state_code ORDER BY employees DESC, alias_1)::INTEGER AS sector_rank
FROM (
    SELECT ref_year, state_code, alias_1, sum(employees)::BIGINT AS employees
    FROM register JOIN label_by_rules USING (establishment_id, ref_year)
    WHERE state_code IS NOT NULL AND alias_1 IS NOT NULL AND employees > 0 GROUP BY ALL)
