SELECT edition_id, row_no, cnae,
    CASE WHEN length(cnae) >= 2 THEN cnae[:2] END AS cnae_divisao,
    CASE WHEN length(cnae) >= 3 THEN cnae[:3] END AS cnae_grupo,
    CASE WHEN length(cnae) >= 4 THEN cnae[:4] END AS cnae_classe,
    sentences(cnae_descr) AS cnae_descr, isic,
    CASE WHEN length(isic) >= 2 THEN isic[:2] END AS isic_divisao,
    CASE WHEN length(isic) >= 3 THEN isic[:3] END AS isic_grupo,
    CASE WHEN length(isic) >= 4 THEN isic[:4] END AS isic_classe,
    sentences(isic_descr) AS isic_descr, isic_obs
FROM (
    SELECT edition_id, row_no, code(cnae) AS cnae, cell(cnae_descr) AS cnae_descr,
        cell(isic) AS isic, cell(isic_descr) AS isic_descr, cell(isic_obs) AS isic_obs
    FROM rename_by_position)
WHERE NOT regexp_full_match(isic, '[A-Z]')
