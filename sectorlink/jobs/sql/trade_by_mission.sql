SELECT trade_year, missao, count(*) AS n_lines, sum(exported)::BIGINT AS export_cents,
    sum(imported)::BIGINT AS import_cents
FROM (
    SELECT DISTINCT line_id, trade_year, exported, imported, missao
    FROM accepted_lines l
    LEFT JOIN mission_mapping m
        ON m.edition_id = l.edition_id AND starts_with(ncm, hs) AND missao IS NOT NULL)
GROUP BY ALL
