SELECT establishment_id, ref_year, cnae, rule_list, rule_no, rule_label
FROM register
LEFT JOIN label_rules
    ON length(cnae) >= 2 AND list_contains(codes, if(length(codes[1]) = 3, cnae[:3], cnae[:2]))
