SELECT edition_id, row_no, c1 AS isic, c2 AS isic_descr, c3 AS cnae, c4 AS mark,
    c5 AS cnae_descr, c6 AS isic_obs
FROM raw_bridge b
WHERE row_no > (
    SELECT min(row_no) FROM map_all_columns h
    WHERE h.edition_id = b.edition_id AND h.row_no > 53
        AND coalesce(h.c1, h.c2, h.c3, h.c4, h.c5, h.c6) IS NOT NULL)
