SELECT c.edition_id, cnae,
    arg_max(origin, length(origin)) FILTER (target = 'scnt') AS scnt_from,
    coalesce(arg_max(listed, length(origin)) FILTER (target = 'scnt'), []) AS scnt_codes,
    arg_max(origin, length(origin)) FILTER (target = 'isic') AS isic_from,
    coalesce(arg_max(listed, length(origin)) FILTER (target = 'isic'), []) AS isic_codes,
    arg_max(origin, length(origin)) FILTER (target = 'ocde') AS ocde_from,
    coalesce(arg_max(listed, length(origin)) FILTER (target = 'ocde'), []) AS ocde_classes
FROM listed_codes c
LEFT JOIN mapped_values m ON m.edition_id = c.edition_id AND starts_with(cnae, origin)
GROUP BY ALL
