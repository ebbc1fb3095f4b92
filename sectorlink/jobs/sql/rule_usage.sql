SELECT rule_list, rule_no, r.rule_label, count(first_no) AS n_matched,
    count(*) FILTER (first_no = rule_no) AS n_won
FROM label_rules r
LEFT JOIN (
    SELECT *, min(rule_no) OVER (PARTITION BY establishment_id, ref_year, rule_list) AS first_no
    FROM rule_matches) USING (rule_list, rule_no)
GROUP BY ALL
