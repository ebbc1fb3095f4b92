SELECT filing_id, sentences(typed) AS sentence_text, plain(typed) AS plain_text,
    slug(typed) AS slug
FROM (SELECT DISTINCT filing_id, cell(activity_text) AS typed FROM filings)
