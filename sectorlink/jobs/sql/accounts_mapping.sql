WITH data AS (
    SELECT edition_id, names, [cell(c1), cell(c2), cell(c3), cell(c4)] AS cells
    FROM drop_footer_rows JOIN accounts_headers USING (edition_id)
    WHERE row_no > header_row_no
        AND edition_id NOT IN (SELECT edition_id FROM accounts_header_problems)
), tokens AS (
    SELECT edition_id, cells[list_position(names, 'ativ_divulg')] AS scnt_ativ,
        cells[list_position(names, 'descr_ativ_divulgacao')] AS scnt_ativ_descr,
        unnest(coalesce(string_split(replace(
            cells[list_position(names, 'resumo_cnae_2_0_ativ_divisao_2dig')], '*', ''), '+'),
            [NULL])) AS token
    FROM data
)
SELECT edition_id, trimmed(token) AS cnae,
    CASE WHEN length(cnae) = 2 THEN cnae END AS cnae_divisao,
    CASE WHEN length(cnae) = 3 THEN cnae END AS cnae_grupo,
    CASE WHEN length(cnae) = 4 THEN cnae END AS cnae_classe,
    scnt_ativ, scnt_ativ_descr,
    CASE WHEN cnae IN ('85', '86', '87') THEN 'Cnae está decomposta em mais de uma atividade do '
        || 'SCN segundo a unidade produtiva pública/privada' ELSE '' END AS scnt_ativ_obs
FROM tokens
