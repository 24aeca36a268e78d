WITH timed AS (
    SELECT *, max(broker_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
    FROM topic_incidents
)
SELECT district, timezone('UTC', epoch_ms(broker_week)) AS window_start,
    count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    index_crimes / total * 100 > 40 AS anomalous
FROM timed
WHERE stream_ms IS NULL OR broker_week + 604800000 > stream_ms
GROUP BY district, broker_week
