SELECT m.*, scnt_ativ, isic
FROM (SELECT edition_id, row_no, missao, code(cnae) AS cnae FROM mission_mapping) m
LEFT JOIN accounts_mapping a ON a.edition_id = m.edition_id AND a.cnae IS NOT DISTINCT FROM m.cnae
LEFT JOIN industry_bridge b ON b.edition_id = m.edition_id AND b.cnae IS NOT DISTINCT FROM m.cnae
