SELECT edition_id, sheet, cnae, n_rows, if(completed IS NULL, 'absent', 'check_digit') AS reason,
    coalesce(completed, ancestor) AS nearest_cnae
FROM (
    SELECT *,
        (SELECT min(c.cnae) FROM listed_codes c WHERE c.edition_id = o.edition_id
            AND length(c.cnae) = 5 AND c.cnae[:4] = o.cnae) AS completed,
        (SELECT arg_max(c.cnae, length(c.cnae)) FROM listed_codes c
            WHERE c.edition_id = o.edition_id AND starts_with(o.cnae, c.cnae)) AS ancestor
    FROM (
        SELECT edition_id, sheet, cnae, count(*) AS n_rows
        FROM (
            SELECT edition_id, 'accounts' AS sheet, cnae FROM accounts_mapping
            UNION ALL SELECT edition_id, 'bridge', cnae FROM industry_bridge)
        ANTI JOIN listed_codes USING (edition_id, cnae)
        WHERE cnae <> '' GROUP BY ALL) o)
