SELECT s.edition_id, section.letter AS cnae_secao,
    s.cnae[:2] AS cnae_divisao, d.cnae_descr AS cnae_divisao_descr,
    s.cnae[:3] AS cnae_grupo, g.cnae_descr AS cnae_grupo_descr,
    s.cnae[:5] AS cnae_classe, c.cnae_descr AS cnae_classe_descr,
    s.cnae AS cnae_subclasse, s.cnae_descr AS cnae_subclasse_descr
FROM listed_codes s
ASOF LEFT JOIN (
    SELECT edition_id, row_no, cell(cnae) AS letter FROM raw_long
    WHERE regexp_full_match(letter, '[A-Z]')
) section ON section.edition_id = s.edition_id AND section.row_no < s.row_no
LEFT JOIN listed_codes d ON d.edition_id = s.edition_id AND d.cnae = s.cnae[:2]
LEFT JOIN listed_codes g ON g.edition_id = s.edition_id AND g.cnae = s.cnae[:3]
LEFT JOIN listed_codes c ON c.edition_id = s.edition_id AND c.cnae = s.cnae[:5]
WHERE length(s.cnae) = 7
