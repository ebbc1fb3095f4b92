SELECT line_id, co_ncm, establishment_id, count(*) OVER (PARTITION BY co_ncm) AS n_same_product,
    count(*) OVER (PARTITION BY establishment_id) AS n_same_establishment
FROM trade_lines
