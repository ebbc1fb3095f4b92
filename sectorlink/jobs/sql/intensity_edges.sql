SELECT *,
    CASE WHEN n_isic_por_cnae = 1 AND n_cnae_por_isic = 1 THEN '1:1'
        WHEN n_isic_por_cnae = 1 THEN '1:n' WHEN n_cnae_por_isic = 1 THEN 'n:1'
        ELSE 'n:n' END AS cardinalidade,
    if(cardinalidade = '1:1', 'típica', 'não típica') AS status
FROM (
    SELECT edition_id,
        row_number() OVER (
            PARTITION BY edition_id ORDER BY isic NULLS LAST, r.row_no, b.row_no) AS sort_pos,
        isic, ocde_class, cnae,
        count(*) OVER (PARTITION BY edition_id, cnae) AS n_isic_por_cnae,
        count(*) OVER (PARTITION BY edition_id, isic) AS n_cnae_por_isic
    FROM ratings r LEFT JOIN industry_bridge b USING (edition_id, isic))
