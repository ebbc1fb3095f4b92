SELECT *, year(trade_date)::INTEGER AS trade_year,
    date_trunc('month', trade_date)::DATE AS trade_month,
    if(flow = 'export', value_cents, 0) AS exported, if(flow = 'import', value_cents, 0) AS imported
FROM checked_lines WHERE status = 'accepted'
