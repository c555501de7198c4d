SELECT make_timestamp((epoch_us(ingest_timestamp) // 3600000000) * 3600000000) AS ingest_hour, count(*) AS lines,
    count(*) FILTER (WHERE epoch_us(ingest_timestamp) - create_timestamp * 1000000 > 86400000000) AS late_lines,
    max(epoch_us(ingest_timestamp) - create_timestamp * 1000000) / 3600000000.0 AS max_delay_hours
FROM order_items GROUP BY 1
