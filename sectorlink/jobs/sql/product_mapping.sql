SELECT edition_id, row_no, field(co_ncm) AS ncm, field(no_ncm_por) AS ncm_descr,
    field(co_isic_classe) AS isic
FROM raw_products
