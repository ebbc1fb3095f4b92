SELECT edition_id, trade_year, flow, cnae, sum(value_cents * coalesce(weight, 1)) AS value_cents
FROM accepted_lines
LEFT JOIN (SELECT * FROM bridge_weights WHERE weight > 0) USING (edition_id, isic)
GROUP BY ALL
