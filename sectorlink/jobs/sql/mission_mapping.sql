SELECT edition_id, row_no, cell(cnae) AS cnae, cell(missao) AS missao, cell(hs) AS hs
FROM raw_missions
