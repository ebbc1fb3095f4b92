SELECT establishment_id, ref_year, r.edition_id, cnae,
    arg_max(origin, length(origin)) FILTER (target = 'scnt') AS scnt_from,
    coalesce(arg_max(listed, length(origin)) FILTER (target = 'scnt'), []) AS scnt_codes,
    arg_max(origin, length(origin)) FILTER (target = 'isic') AS isic_from,
    coalesce(arg_max(listed, length(origin)) FILTER (target = 'isic'), []) AS isic_codes
FROM register r
LEFT JOIN mapped_values m ON m.edition_id = r.edition_id AND starts_with(cnae, origin)
GROUP BY ALL
