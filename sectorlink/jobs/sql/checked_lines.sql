SELECT line_id, l.edition_id, establishment_id, trade_date, flow, l.ncm, isic, ocde_class,
    value_cents,
    CASE WHEN flow IS NULL OR flow NOT IN ('export', 'import') THEN 'bad_flow'
        WHEN value_cents IS NULL OR value_cents < 0 THEN 'bad_value' ELSE 'accepted' END AS status,
    country_code
FROM (SELECT DISTINCT *, code(co_ncm) AS ncm FROM trade_lines) l
LEFT JOIN product_intensity USING (edition_id, ncm)
