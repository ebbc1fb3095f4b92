WITH revisions AS (
    SELECT edition_id, predecessor_id FROM editions
    WHERE edition_id IN (SELECT edition_id FROM listed_codes)
        AND predecessor_id IN (SELECT edition_id FROM listed_codes)
)
SELECT edition_id, predecessor_id, cnae,
    CASE WHEN a.row_no IS NULL THEN 'added' WHEN b.row_no IS NULL THEN 'removed'
        ELSE 'reworded' END AS change_kind,
    a.cnae_descr AS old_descr, b.cnae_descr AS new_descr
FROM (
    SELECT r.*, cnae, cnae_descr, row_no
    FROM revisions r JOIN listed_codes c ON c.edition_id = predecessor_id) a
FULL JOIN (SELECT * FROM revisions JOIN listed_codes USING (edition_id)) b
    USING (edition_id, predecessor_id, cnae)
WHERE change_kind <> 'reworded' OR old_descr IS DISTINCT FROM new_descr
