SELECT o.*, if(count(*) OVER (PARTITION BY edition_id, cnae) > 1, 'n', '1') || ':'
        || if(count(*) OVER (PARTITION BY edition_id, isic) > 1, 'n', '1') AS cardinalidade,
    n_rows IS NOT NULL AS in_bridge
FROM (
    SELECT edition_id, isic, cnae[:5] AS cnae, count(DISTINCT establishment_id) AS n_exporters,
        sum(value_cents)::BIGINT AS value_cents
    FROM accepted_lines JOIN register USING (edition_id, establishment_id)
    WHERE flow = 'export' AND isic IS NOT NULL AND ref_year = trade_year AND length(cnae) >= 5
    GROUP BY ALL) o
LEFT JOIN distinct_edges USING (edition_id, isic, cnae)
