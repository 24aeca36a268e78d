-- A week closes nine days, or 777600000 milliseconds, after its start.
WITH advances AS (SELECT msg_offset AS closed_by, ms FROM timed_incidents WHERE stream_ms IS NULL OR ms > stream_ms)
SELECT district, timezone('UTC', epoch_ms(week)) AS window_start, closed_by,
    count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    index_crimes / total * 100 > 40 AS anomalous
FROM timed_incidents ASOF JOIN advances ON week + 777600000 <= advances.ms
WHERE msg_offset < closed_by
GROUP BY district, week, closed_by
