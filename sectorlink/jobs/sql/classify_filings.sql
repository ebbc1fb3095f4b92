SELECT establishment_id, ref_year, filing_id, r.edition_id, r.cnae, employees, ocde_class,
    CASE WHEN r.cnae IS NULL OR length(r.cnae) < 3 THEN 'no_code'
        WHEN n_classes IS NULL THEN 'outside' WHEN n_classes = 0 THEN 'unclassified'
        WHEN n_classes > 1 THEN 'ambiguous' WHEN by_group THEN 'group'
        WHEN by_division THEN 'division' ELSE 'exception' END AS decided_by,
    alias_1
FROM register r
JOIN label_by_rules USING (establishment_id, ref_year)
LEFT JOIN group_classes g
    ON g.edition_id = r.edition_id AND cnae_grupo = r.cnae[:3] AND length(cnae_grupo) = 3
