SELECT filing_id, length(activity_text)::INTEGER AS n_chars FROM filings
