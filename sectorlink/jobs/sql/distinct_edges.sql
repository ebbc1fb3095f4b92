SELECT edition_id, isic, cnae, count(*) AS n_rows
FROM industry_bridge WHERE cnae IS NOT NULL GROUP BY ALL
