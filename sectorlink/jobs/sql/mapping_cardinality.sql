SELECT *,
    if(n_isic_por_cnae > 1, 'n', '1') || ':' || if(n_cnae_por_isic > 1, 'n', '1') AS cardinalidade,
    if(cardinalidade = '1:1', 'típica', 'não típica') AS status
FROM (
    SELECT *, count(*) OVER (PARTITION BY edition_id, isic) AS n_cnae_por_isic,
        count(*) OVER (PARTITION BY edition_id, cnae) AS n_isic_por_cnae
    FROM distinct_edges)
