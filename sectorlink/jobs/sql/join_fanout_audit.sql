SELECT l.edition_id, l.ncm, n_left, n_right, n_left * n_right AS n_joined,
    (value * (n_right - 1))::BIGINT AS excess_cents
FROM (
    SELECT edition_id, code(co_ncm) AS ncm, count(*) AS n_left,
        coalesce(sum(value_cents), 0) AS value
    FROM trade_lines GROUP BY ALL) l
JOIN (SELECT edition_id, ncm, count(*) AS n_right FROM product_mapping GROUP BY ALL) p
    ON p.edition_id = l.edition_id AND p.ncm IS NOT DISTINCT FROM l.ncm
WHERE n_left > 1 AND n_right > 1
