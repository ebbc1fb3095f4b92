SELECT trade_year, flow, ocde_class,
    row_number() OVER (same ORDER BY value_cents DESC, ncm)::INTEGER AS product_rank, ncm,
    value_cents, n_countries, value_cents / nullif(sum(value_cents) OVER same, 0) AS value_share
FROM (
    SELECT trade_year, flow, ocde_class, ncm, sum(value_cents)::BIGINT AS value_cents,
        count(DISTINCT country_code) AS n_countries
    FROM accepted_lines WHERE ocde_class IS NOT NULL GROUP BY ALL)
WINDOW same AS (PARTITION BY trade_year, flow, ocde_class)
QUALIFY product_rank <= 10
