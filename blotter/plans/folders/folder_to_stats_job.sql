SELECT month, category, district, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes
FROM file_incidents
GROUP BY ALL
