SELECT establishment_id, ref_year, cnae,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'alias_1') AS alias_1,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'alias_2') AS alias_2,
    arg_min(rule_label, rule_no) FILTER (rule_list = 'regra_atipica') AS regra_atipica
FROM rule_matches GROUP BY ALL
