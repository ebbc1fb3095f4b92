SELECT edition_id, ncm, isic, cnae
FROM product_mapping LEFT JOIN industry_bridge USING (edition_id, isic)
