SELECT filing_id,
    CASE WHEN employees BETWEEN 0 AND 9 THEN 'micro' WHEN employees BETWEEN 10 AND 49 THEN 'small'
        WHEN employees BETWEEN 50 AND 249 THEN 'medium' WHEN employees >= 250 THEN 'large'
        ELSE 'unknown' END AS size_band
FROM filings
