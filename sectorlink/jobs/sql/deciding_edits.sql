SELECT * FROM valid_edits
QUALIFY row_number() OVER (
    PARTITION BY edition_id, cnae, isic ORDER BY edited_at DESC, edit_id DESC) = 1
