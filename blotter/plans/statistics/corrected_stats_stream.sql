WITH latest AS (
    SELECT * FROM topic_incidents
    QUALIFY incident_id = '' OR msg_offset = max(msg_offset) OVER (PARTITION BY incident_id)
)
SELECT month, category, district, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes
FROM latest
GROUP BY ALL
