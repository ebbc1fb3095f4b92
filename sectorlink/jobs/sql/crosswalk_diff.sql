WITH links AS (
    SELECT DISTINCT edition_id, cnae, target_column, target_value
    FROM crosswalk_long UNPIVOT (target_value FOR target_column IN (scnt_ativ, isic, ocde_class))
    WHERE cnae <> ''
), revisions AS (
    SELECT edition_id, predecessor_id FROM editions
    WHERE edition_id IN (SELECT edition_id FROM links)
        AND predecessor_id IN (SELECT edition_id FROM links)
), later AS (
    SELECT r.*, l.* EXCLUDE (edition_id)
    FROM revisions r JOIN links l ON l.edition_id = r.edition_id
), earlier AS (
    SELECT r.*, l.* EXCLUDE (edition_id)
    FROM revisions r JOIN links l ON l.edition_id = r.predecessor_id
)
SELECT *, 'added' AS change_kind FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
