WITH log AS (
    SELECT * FROM valid_edits UNION ALL SELECT *, 'put', NULL, NULL FROM starting_edges
), changes AS (
    SELECT * FROM log
    WINDOW edge AS (PARTITION BY edition_id, cnae, isic ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY edit_kind <> lag(edit_kind, 1, 'delete') OVER edge
        OR (edit_kind = 'put' AND isic_obs IS DISTINCT FROM lag(isic_obs) OVER edge)
)
SELECT edition_id, cnae, isic, count(*) FILTER (edit_kind = 'put') OVER edge AS version_no,
    isic_obs, make_timestamp(epoch_us(edited_at)) AS valid_from,
    make_timestamp(epoch_us(lead(edited_at) OVER edge)) AS valid_to
FROM changes
WINDOW edge AS (PARTITION BY edition_id, cnae, isic ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY edit_kind = 'put'
