SELECT * FROM taxonomy_wide WHERE cnae_secao = 'C'
