SELECT edition_id, cnae, isic, isic_obs FROM industry_bridge WHERE cnae IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edition_id, cnae, isic ORDER BY row_no) = 1
