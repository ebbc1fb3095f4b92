SELECT * EXCLUDE (country_code) FROM checked_lines
