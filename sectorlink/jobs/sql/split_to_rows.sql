SELECT establishment_id, ref_year, token_no, s.cnae AS cnae_secundaria
FROM register JOIN split_code_lists s USING (filing_id)
