SELECT edition_id, cnae_divisao, cnae_grupo, cnae_grupo_descr,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'alias_1') AS alias_1,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'alias_2') AS alias_2,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'regra_atipica') AS regra_atipica
FROM taxonomy_wide
LEFT JOIN label_rules ON list_contains(codes, if(length(codes[1]) = 3, cnae_grupo, cnae_divisao))
WHERE cnae_secao = 'C'
GROUP BY ALL
