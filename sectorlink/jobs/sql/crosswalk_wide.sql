SELECT * FROM taxonomy_wide
