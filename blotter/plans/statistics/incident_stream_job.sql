WITH timed AS (
    SELECT *, max(broker_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
    FROM topic_incidents
),
kept AS (
    SELECT *, count(*) OVER so_far AS n, count(*) FILTER (is_index) OVER so_far AS x
    FROM timed
    WHERE stream_ms IS NULL OR broker_week + 604800000 > stream_ms
    WINDOW so_far AS (PARTITION BY district, broker_week ORDER BY msg_offset)
)
SELECT 'stats' AS feed, month AS period, category, district,
    count(*) AS messages, count(*) AS total, count(*) FILTER (is_index) AS index_crimes
FROM topic_incidents
GROUP BY month, category, district
UNION ALL
SELECT 'alerts', strftime(epoch_ms(broker_week), '%Y-%m-%dT%H:%M:%SZ'), '', district, count(*), max(n), max(x)
FROM kept
WHERE x / n * 100 > 40
GROUP BY district, broker_week
