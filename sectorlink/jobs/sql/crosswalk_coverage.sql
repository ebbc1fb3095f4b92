SELECT edition_id, length(cnae)::INTEGER AS code_length, sum(n)::BIGINT AS n_rows,
    count(*) AS n_codes, count(*) FILTER (scnt) AS n_with_scnt,
    count(*) FILTER (isic) AS n_with_isic, count(*) FILTER (ocde) AS n_with_ocde,
    count(*) FILTER (NOT (scnt OR isic OR ocde)) AS n_unmapped, max(n) AS max_rows_per_code
FROM (
    SELECT edition_id, cnae, count(*) AS n, count(scnt_ativ) > 0 AS scnt, count(isic) > 0 AS isic,
        count(ocde_class) > 0 AS ocde
    FROM crosswalk_long WHERE cnae IS NOT NULL GROUP BY ALL)
GROUP BY ALL
