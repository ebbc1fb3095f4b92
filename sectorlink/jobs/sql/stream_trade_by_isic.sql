SELECT trade_month, flow, isic[:2] AS isic_divisao, count(*) AS n_lines,
    sum(value_cents)::BIGINT AS value_cents
FROM accepted_lines GROUP BY ALL
