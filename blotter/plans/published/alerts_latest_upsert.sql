SELECT district, window_start, window_end, total, index_crimes, percentage, count(*) OVER whole AS messages,
    arg_min(broker_ts, msg_offset) OVER whole AS first_seen, max(percentage) OVER whole AS peak_percentage
FROM readable_alerts
WINDOW whole AS (PARTITION BY district, window_start, window_end)
QUALIFY msg_offset = max(msg_offset) OVER whole
