SELECT * EXCLUDE (activity_text) REPLACE (make_timestamp(epoch_us(filed_at)) AS filed_at)
FROM filings
