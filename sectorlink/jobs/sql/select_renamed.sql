SELECT edition_id, row_no, co_ncm AS ncm, co_isic_classe AS isic FROM raw_products
