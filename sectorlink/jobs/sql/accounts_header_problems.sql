SELECT * FROM (
    SELECT edition_id, header_row_no, [
        name FOR name IN ['ativ_divulg', 'descr_ativ_divulgacao', 'secao_isic_rev_4_1',
            'resumo_cnae_2_0_ativ_divisao_2dig']
        IF NOT coalesce(list_contains(names, name), false)] AS missing_names
    FROM (SELECT DISTINCT edition_id FROM raw_accounts)
    LEFT JOIN accounts_headers USING (edition_id))
WHERE len(missing_names) > 0
