WITH RECURSIVE walks AS (
    SELECT edition_id, cnae, edition_id AS since_edition_id, 0::BIGINT AS n_steps FROM listed_codes
    UNION ALL
    SELECT w.edition_id, w.cnae, earlier.edition_id, n_steps + 1
    FROM walks w
    JOIN editions e ON e.edition_id = since_edition_id
    JOIN editions earlier
        ON earlier.edition_id = e.predecessor_id AND earlier.released_on < e.released_on
    JOIN listed_codes c ON c.edition_id = earlier.edition_id AND c.cnae = w.cnae
)
SELECT w.edition_id, cnae, since_edition_id, released_on AS since_date, n_steps
FROM walks w LEFT JOIN editions e ON e.edition_id = since_edition_id
QUALIFY n_steps = max(n_steps) OVER (PARTITION BY w.edition_id, cnae)
