WITH weighed AS (
    SELECT *, count(district) OVER (PARTITION BY year(utc), com_area, district) AS weight
    FROM archive_incidents
    WHERE event_ts IS NOT NULL
)
SELECT year(utc)::INTEGER AS year, com_area, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    index_crimes / total * 100 AS percentage, count(DISTINCT district) AS districts,
    first(district ORDER BY weight DESC, district) AS main_district
FROM weighed
GROUP BY 1, 2
