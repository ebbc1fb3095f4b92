SELECT isic[:2] AS isic_divisao, flow, trade_year, count(DISTINCT establishment_id) AS n_traders
FROM accepted_lines WHERE isic IS NOT NULL AND establishment_id IS NOT NULL
GROUP BY isic_divisao, flow, ROLLUP (trade_year)
