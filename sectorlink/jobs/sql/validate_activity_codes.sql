SELECT establishment_id, ref_year, cnae, status,
    CASE WHEN status = 'lost_zero' THEN '0' || cnae
        WHEN status IN ('valid', 'retired', 'unknown') THEN nearest END AS usable_cnae
FROM (
    SELECT r.*,
        CASE WHEN r.cnae IS NULL THEN 'no_code' WHEN e.edition_id IS NULL THEN 'no_edition'
            WHEN own.cnae IS NOT NULL THEN 'valid' WHEN padded.cnae IS NOT NULL THEN 'lost_zero'
            WHEN earlier.cnae IS NOT NULL THEN 'retired' ELSE 'unknown' END AS status,
        (SELECT arg_max(c.cnae, length(c.cnae)) FROM listed_codes c
            WHERE c.edition_id = r.edition_id AND starts_with(r.cnae, c.cnae)) AS nearest
    FROM register r
    LEFT JOIN editions e ON e.edition_id = r.edition_id
    LEFT JOIN listed_codes own ON own.edition_id = r.edition_id AND own.cnae = r.cnae
    LEFT JOIN listed_codes padded
        ON padded.edition_id = r.edition_id AND padded.cnae = '0' || r.cnae
    LEFT JOIN listed_codes earlier ON earlier.edition_id = predecessor_id AND earlier.cnae = r.cnae)
