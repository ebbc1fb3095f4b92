SELECT filing_id, token_no::INTEGER AS token_no, trimmed(token) AS cnae,
    CASE WHEN length(cnae) = 2 THEN cnae END AS cnae_divisao,
    CASE WHEN length(cnae) = 3 THEN cnae END AS cnae_grupo,
    CASE WHEN length(cnae) = 4 THEN cnae END AS cnae_classe,
    coalesce(cnae IN ('85', '86', '87'), false) AS split_by_ownership
FROM (
    SELECT filing_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT DISTINCT filing_id,
            coalesce(string_split(replace(cnae_secundaria, '*', ''), '+'), [NULL]) AS tokens
        FROM filings))
