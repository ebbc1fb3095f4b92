SELECT filing_id,
    CASE WHEN employees > 0 THEN 'employer' WHEN employees <= 0 THEN 'no_staff' END AS unit_kind
FROM filings
