SELECT edition_id, row_no, COLUMNS('^isic') FROM industry_bridge
