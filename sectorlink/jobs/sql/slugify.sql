SELECT edition_id, row_no, slug(ncm_descr) AS slug FROM product_mapping
