WITH stamped AS (
    SELECT msg_offset, list_filter(msg_headers, lambda h: h.header_key = 'record-timestamp')[-1].header_value AS stamp
    FROM stats_topic
)
SELECT msg_offset, total IS NOT NULL AS readable, month, category, district, total, arrests, domestic, index_crimes,
    CASE WHEN regexp_full_match(stamp, '-?[0-9]{1,13}') THEN timezone('UTC', epoch_ms(stamp::BIGINT)) END AS event_ts
FROM stamped LEFT JOIN readable_stats USING (msg_offset)
