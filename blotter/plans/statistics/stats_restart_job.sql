WITH runs AS (
    SELECT *, coalesce(msg_offset < (
        SELECT min(msg_offset) FROM incident_topic WHERE broker_ts >= TIMESTAMPTZ '2023-10-15 00:00:00+00'
    ), true) AS before_stop
    FROM topic_incidents
),
counted AS (
    SELECT month, district, arrest, is_domestic, before_stop,
        if(before_stop, runs.category, coalesce(revised.category, 'UNKNOWN')) AS category,
        if(before_stop, runs.is_index, revised.is_index) AS is_index
    FROM runs LEFT JOIN revised_codes revised USING (offense_code)
)
SELECT month, category, district, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (before_stop) AS total_before_stop
FROM counted
GROUP BY ALL
