WITH by_event AS (
    SELECT district, week, count(*) AS n, count(*) FILTER (is_index) AS x, x / n * 100 > 40 AS anomalous
    FROM topic_incidents
    WHERE week IS NOT NULL
    GROUP BY district, week
),
by_broker AS (
    SELECT district, broker_week AS week, count(*) AS n, count(*) FILTER (is_index) AS x, x / n * 100 > 40 AS anomalous
    FROM topic_incidents
    GROUP BY district, broker_week
)
SELECT district, timezone('UTC', epoch_ms(week)) AS window_start,
    coalesce(e.n, 0) AS event_total, coalesce(e.x, 0) AS event_index_crimes,
    coalesce(b.n, 0) AS broker_total, coalesce(b.x, 0) AS broker_index_crimes,
    CASE WHEN e.anomalous AND b.anomalous THEN 'both' WHEN e.anomalous THEN 'event_only' ELSE 'broker_only' END
        AS verdict
FROM by_event e FULL JOIN by_broker b USING (district, week)
WHERE e.anomalous OR b.anomalous
