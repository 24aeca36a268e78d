-- Thirty days are 2592000000 milliseconds.
WITH windowed AS (
    SELECT district, stream_ms, revised.is_index, floor(ms / 2592000000)::BIGINT * 2592000000 AS start
    FROM timed_incidents LEFT JOIN revised_codes revised USING (offense_code)
)
SELECT district, timezone('UTC', epoch_ms(start)) AS window_start,
    timezone('UTC', epoch_ms(start + 2592000000)) AS window_end,
    count(*) AS total, count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (is_index) / count(*) * 100 AS percentage
FROM windowed
WHERE stream_ms IS NULL OR start + 2592000000 > stream_ms
GROUP BY district, start
HAVING percentage > 35
