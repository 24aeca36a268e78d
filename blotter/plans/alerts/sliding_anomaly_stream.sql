WITH windowed AS (SELECT *, (floor(ms / 86400000)::BIGINT - unnest(range(7))) * 86400000 AS start FROM timed_incidents)
SELECT district, timezone('UTC', epoch_ms(start)) AS window_start,
    timezone('UTC', epoch_ms(start + 604800000)) AS window_end,
    count(*) AS total, count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (is_index) / count(*) * 100 AS percentage
FROM windowed
WHERE stream_ms IS NULL OR start + 604800000 > stream_ms
GROUP BY district, start
HAVING percentage > 40
