SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM trade_lines
