SELECT filing_id, employees > 0 AND payroll_cents = 0 AS unpaid_staff FROM filings
