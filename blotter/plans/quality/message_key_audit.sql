SELECT DATE '1970-01-01' + floor(epoch_us(broker_ts) / 86400000000)::INTEGER AS day, count(*) AS messages,
    count(*) FILTER (msg_key = line_key) AS intact,
    count(*) FILTER (msg_key IS NULL) AS keyless,
    count(*) FILTER (msg_key IS NOT NULL AND msg_key IS DISTINCT FROM line_key) AS mismatched
FROM keyed_lines
WHERE source = 'topic'
GROUP BY ALL
