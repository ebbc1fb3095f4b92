SELECT edition_id, row_no, cnae_subclasse[1:4] AS class_digits, cnae_subclasse[5:5] AS check_digit,
    cnae_subclasse[6:7] AS subclass_digits
FROM taxonomy_wide
