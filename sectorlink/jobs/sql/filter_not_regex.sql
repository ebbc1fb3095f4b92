SELECT * FROM raw_long WHERE NOT regexp_full_match(cell(cnae), '[A-Z]')
