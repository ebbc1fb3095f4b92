SELECT edition_id, ncm,
    CASE WHEN edition_id IS NULL THEN 'no_edition' WHEN ncm IS NULL THEN 'no_code'
        WHEN n_isic IS NULL THEN 'unlisted' WHEN n_isic = 0 THEN 'no_isic'
        WHEN n_isic > 1 THEN 'several_isic' WHEN rated_isic IS NULL THEN 'unrated'
        ELSE 'several_classes' END AS reason,
    count(*) AS n_lines, sum(value_cents)::BIGINT AS value_cents, min(trade_date) AS first_traded,
    max(trade_date) AS last_traded
FROM accepted_lines l LEFT JOIN product_intensity USING (edition_id, ncm)
WHERE l.ocde_class IS NULL GROUP BY ALL
