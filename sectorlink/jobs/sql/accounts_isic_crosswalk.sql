SELECT *, if(count(*) OVER (PARTITION BY edition_id, isic_divisao) > 1, 'n', '1') || ':'
    || if(count(*) OVER (PARTITION BY edition_id, scnt_ativ) > 1, 'n', '1') AS cardinalidade
FROM (
    SELECT edition_id, scnt_ativ, isic[:2] AS isic_divisao, count(DISTINCT cnae) AS n_subclasses
    FROM crosswalk_inherited, unnest(scnt_codes) a (scnt_ativ), unnest(isic_codes) i (isic)
    WHERE length(cnae) = 7 GROUP BY ALL)
