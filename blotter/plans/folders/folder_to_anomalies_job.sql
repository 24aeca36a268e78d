SELECT district, strftime(epoch_ms(week), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(epoch_ms(week + 604800000), '%Y-%m-%dT%H:%M:%SZ') AS window_end,
    count(*) AS total, count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (is_index) / count(*) * 100 AS percentage
FROM file_incidents
WHERE week IS NOT NULL
GROUP BY district, week
HAVING percentage > 40
