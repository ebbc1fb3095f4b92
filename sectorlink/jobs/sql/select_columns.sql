SELECT co_ncm, flow, value_cents, line_id FROM trade_lines
