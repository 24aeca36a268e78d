SELECT district, strftime(epoch_ms(week), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(epoch_ms(week + 604800000), '%Y-%m-%dT%H:%M:%SZ') AS window_end, total, index_crimes, percentage
FROM kept_incidents
QUALIFY total = max(total) OVER (PARTITION BY district, week) AND percentage > 40
