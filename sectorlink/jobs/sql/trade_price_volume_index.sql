WITH products AS (
    SELECT flow, ocde_class, trade_year, ncm, sum(value_cents) AS cents, sum(net_kg) AS kg,
        cents / kg AS price
    FROM accepted_lines JOIN (SELECT DISTINCT line_id, net_kg FROM trade_lines) USING (line_id)
    WHERE ncm IS NOT NULL AND value_cents > 0 AND net_kg > 0 GROUP BY 1, 2, 3, 4
), years AS (
    SELECT flow, ocde_class, trade_year, sum(cents)::BIGINT AS value_cents,
        lag(trade_year) OVER (PARTITION BY flow, ocde_class ORDER BY trade_year) AS old_year
    FROM products GROUP BY 1, 2, 3
), links AS (
    SELECT y.flow, y.ocde_class, y.trade_year, value_cents, count(o.ncm) AS n_matched,
        sqrt(sum(n.price * o.kg) / sum(o.price * o.kg)
            * sum(n.price * n.kg) FILTER (o.ncm IS NOT NULL) / sum(o.price * n.kg)) AS price_link
    FROM years y
    JOIN products n ON n.flow = y.flow AND n.trade_year = y.trade_year
        AND n.ocde_class IS NOT DISTINCT FROM y.ocde_class
    LEFT JOIN products o ON o.flow = y.flow AND o.trade_year = old_year AND o.ncm = n.ncm
        AND o.ocde_class IS NOT DISTINCT FROM y.ocde_class
    GROUP BY 1, 2, 3, 4
)
SELECT *, 100 * product(coalesce(price_link, 1)) OVER series AS price_index,
    100 * value_cents / first(value_cents) OVER series * 100 / price_index AS volume_index
FROM links WINDOW series AS (PARTITION BY flow, ocde_class ORDER BY trade_year)
