WITH RECURSIVE steps AS (
    SELECT e.edition_id, max(s.edition_id) AS successor_id
    FROM editions e JOIN editions s ON s.predecessor_id = e.edition_id
        AND s.publisher = e.publisher AND s.released_on > e.released_on
    GROUP BY e.edition_id
), renumbered AS (
    SELECT s.edition_id, was.cnae, min(now.cnae) AS new_number
    FROM steps s
    JOIN listed_codes was ON was.edition_id = s.edition_id
    JOIN listed_codes now ON now.edition_id = successor_id AND now.cnae_descr = was.cnae_descr
        AND length(now.cnae) = length(was.cnae)
    ANTI JOIN listed_codes kept ON kept.edition_id = s.edition_id AND kept.cnae = now.cnae
    GROUP BY ALL HAVING count(*) = 1
), walks AS (
    SELECT establishment_id, ref_year, edition_id, cnae, edition_id AS latest_edition_id,
        cnae AS latest_cnae, 0::BIGINT AS n_steps
    FROM current_filings
    UNION ALL
    SELECT establishment_id, ref_year, w.edition_id, w.cnae, successor_id,
        if(max(p.cnae) = latest_cnae, latest_cnae, coalesce(new_number, max(p.cnae))), n_steps + 1
    FROM walks w
    JOIN steps s ON s.edition_id = latest_edition_id
    LEFT JOIN renumbered r ON r.edition_id = latest_edition_id AND r.cnae = latest_cnae
    LEFT JOIN listed_codes p ON p.edition_id = successor_id
        AND latest_cnae >= p.cnae AND latest_cnae < p.cnae || ':'
    GROUP BY establishment_id, ref_year, w.edition_id, w.cnae, successor_id, latest_cnae,
        new_number, n_steps
)
SELECT * FROM walks QUALIFY n_steps = max(n_steps) OVER (PARTITION BY establishment_id, ref_year)
