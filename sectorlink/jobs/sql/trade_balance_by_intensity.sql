SELECT *, sum(balance_cents) OVER (
    PARTITION BY ocde_class ORDER BY trade_month
    RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)::BIGINT AS balance_12m_cents
FROM (
    SELECT trade_month, ocde_class, count(*) AS n_lines, sum(exported)::BIGINT AS export_cents,
        sum(imported)::BIGINT AS import_cents, sum(exported - imported)::BIGINT AS balance_cents
    FROM accepted_lines GROUP BY ALL)
