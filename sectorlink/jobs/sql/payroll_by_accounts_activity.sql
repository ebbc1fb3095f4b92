WITH narrowed AS (
    SELECT establishment_id, ref_year, employees, payroll_cents, coalesce(
        list(DISTINCT scnt_ativ) FILTER (scnt_ativ IS NOT NULL), any_value(scnt_codes)) AS kept
    FROM harmonize_filings h
    JOIN register USING (establishment_id, ref_year)
    LEFT JOIN accounts_mapping a ON a.edition_id = h.edition_id AND a.cnae = scnt_from
        AND a.cnae IN ('85', '86', '87') AND ownership IN ('pública', 'privada')
        AND ends_with(scnt_ativ_descr, ownership)
    GROUP BY ALL
)
SELECT ref_year, scnt_ativ, sum(coalesce(employees, 0) / k) AS employees,
    sum(coalesce(payroll_cents, 0) / k) AS payroll_cents
FROM (
    SELECT *, greatest(len(kept), 1) AS k, unnest(if(kept = [], [NULL], kept)) AS scnt_ativ
    FROM narrowed)
GROUP BY ALL
