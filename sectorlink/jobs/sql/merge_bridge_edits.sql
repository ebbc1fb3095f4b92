SELECT edition_id, cnae, isic, isic_obs, edit_id AS last_edit_id
FROM deciding_edits WHERE edit_kind = 'put'
UNION ALL
SELECT *, NULL FROM starting_edges ANTI JOIN deciding_edits USING (edition_id, cnae, isic)
