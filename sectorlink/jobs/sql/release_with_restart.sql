SELECT edition_id, output_name, count(*) AS n_rows, count(ocde_class) AS n_classified
FROM (
    SELECT edition_id, 'crosswalk_long' AS output_name, ocde_class FROM crosswalk_long
    UNION ALL SELECT edition_id, 'crosswalk_wide', NULL FROM crosswalk_wide
    UNION ALL SELECT edition_id, 'intensity_by_group', ocde_class FROM intensity_by_group)
GROUP BY ALL
