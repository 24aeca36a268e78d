SELECT month, category, district, concat_ws('_', month, category, district) AS stats_key,
    count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes
FROM topic_incidents
GROUP BY ALL
