SELECT trade_year, l.ocde_class AS product_class, f.ocde_class AS exporter_class,
    count(*) AS n_lines, count(DISTINCT l.establishment_id) AS n_exporters,
    sum(value_cents)::BIGINT AS export_cents
FROM accepted_lines l
LEFT JOIN classify_filings f ON f.establishment_id = l.establishment_id AND ref_year = trade_year
WHERE flow = 'export' GROUP BY ALL
