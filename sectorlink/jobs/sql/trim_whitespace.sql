SELECT filing_id, trimmed(activity_text) AS activity_text FROM filings
