SELECT filing_id, cnae_divisao,
    if(split_by_ownership, 'Cnae está decomposta em mais de uma atividade do '
        || 'SCN segundo a unidade produtiva pública/privada', '') AS scnt_ativ_obs
FROM in_set
