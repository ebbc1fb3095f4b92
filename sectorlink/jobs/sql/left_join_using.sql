SELECT line_id, edition_id, publisher FROM trade_lines LEFT JOIN editions USING (edition_id)
