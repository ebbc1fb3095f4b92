SELECT * EXCLUDE (cnae_secundaria) FROM register
