SELECT line_id, l.establishment_id, trade_date, filing_id, ref_year, code(cnae) AS cnae
FROM trade_lines l
LEFT JOIN filings f ON f.establishment_id = l.establishment_id
    AND epoch_us(filed_at) < epoch_us(trade_date::TIMESTAMP)
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY ref_year DESC, filed_at DESC, filing_id DESC) = 1
