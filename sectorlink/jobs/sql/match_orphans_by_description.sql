WITH orphans AS (
    SELECT edition_id, cnae, list_distinct(regexp_extract_all(slug(cnae_descr), '[^_]+')) AS words
    FROM industry_bridge ANTI JOIN listed_codes USING (edition_id, cnae)
    WHERE cnae IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_id, cnae ORDER BY row_no) = 1
), candidates AS (
    SELECT edition_id, cnae, list_distinct(regexp_extract_all(slug(cnae_descr), '[^_]+')) AS words
    FROM listed_codes
)
SELECT edition_id, cnae, row_number() OVER (
        PARTITION BY edition_id, cnae ORDER BY similarity DESC, candidate_cnae
    )::INTEGER AS match_rank, candidate_cnae, similarity
FROM (
    SELECT o.edition_id, o.cnae, c.cnae AS candidate_cnae, len(list_intersect(o.words, c.words))
        / nullif(len(list_distinct(o.words || c.words)), 0) AS similarity
    FROM orphans o
    JOIN candidates c ON c.edition_id = o.edition_id AND length(c.cnae) = length(o.cnae))
WHERE similarity >= 0.5
QUALIFY match_rank <= 3
