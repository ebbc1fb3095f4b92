SELECT edition_id, row_no, cnae AS industry_code, missao AS mission, hs AS product_prefix
FROM raw_missions
