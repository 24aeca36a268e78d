WITH runs AS (
    SELECT *, coalesce(msg_offset < (
        SELECT min(msg_offset) FROM incident_topic WHERE broker_ts >= TIMESTAMPTZ '2023-10-15 00:00:00+00'
    ), true) AS before_stop
    FROM kept_incidents
)
SELECT district, timezone('UTC', epoch_ms(week)) AS window_start,
    max(total) AS total, max(index_crimes) AS index_crimes,
    count(*) FILTER (percentage > 40 AND before_stop) AS alerts_before,
    count(*) FILTER (percentage > 40 AND NOT before_stop) AS alerts_after
FROM runs
GROUP BY district, week
