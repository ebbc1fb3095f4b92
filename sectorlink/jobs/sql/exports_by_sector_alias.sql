WITH exporters AS (
    SELECT trade_year, alias_1, l.establishment_id, sum(value_cents) AS own,
        sum(sum(value_cents)) OVER (PARTITION BY trade_year, alias_1) AS whole
    FROM accepted_lines l
    LEFT JOIN label_by_rules r ON r.establishment_id = l.establishment_id AND ref_year = trade_year
    WHERE flow = 'export' AND l.establishment_id IS NOT NULL
    GROUP BY trade_year, alias_1, l.establishment_id
), sectors AS (
    SELECT trade_year, alias_1, count(*) AS n_exporters, sum(own)::BIGINT AS export_cents,
        sum((own / nullif(whole, 0)) ** 2) AS concentration
    FROM exporters GROUP BY ALL
)
SELECT s.*, s.export_cents / nullif(earlier.export_cents, 0) AS growth_factor
FROM sectors s
LEFT JOIN sectors earlier
    ON earlier.alias_1 IS NOT DISTINCT FROM s.alias_1 AND earlier.trade_year = s.trade_year - 1
