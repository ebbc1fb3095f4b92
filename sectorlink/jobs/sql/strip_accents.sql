SELECT edition_id, row_no, plain(ncm_descr) AS plain_descr FROM product_mapping
