SELECT * FROM (
    SELECT DISTINCT edition_id, code(cnae) AS cnae, cell(isic) AS isic,
        cell(isic_obs) AS isic_obs, edit_kind, edited_at, edit_id
    FROM bridge_edits)
WHERE edit_kind IN ('put', 'delete') AND cnae IS NOT NULL AND isic IS NOT NULL
