SELECT edition_id, cardinalidade, count(*) AS n_edges, count(last_edit_id) AS n_edited
FROM (
    SELECT *, if(count(*) OVER (PARTITION BY edition_id, cnae) > 1, 'n', '1') || ':'
        || if(count(*) OVER (PARTITION BY edition_id, isic) > 1, 'n', '1') AS cardinalidade
    FROM merge_bridge_edits)
GROUP BY ALL
