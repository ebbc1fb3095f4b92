SELECT edition_id, row_no, COLUMNS('^cnae_(.*)') AS '\1' FROM raw_wide
