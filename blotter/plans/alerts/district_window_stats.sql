SELECT district, timezone('UTC', epoch_ms(week)) AS window_start,
    timezone('UTC', epoch_ms(week + 604800000)) AS window_end,
    count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    index_crimes / total * 100 AS percentage
FROM topic_incidents
WHERE week IS NOT NULL
GROUP BY district, week
