SELECT * FROM raw_accounts
QUALIFY row_number() OVER (PARTITION BY edition_id ORDER BY row_no DESC) > 2
