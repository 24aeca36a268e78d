WITH placed AS (SELECT * REPLACE (coalesce(district, 'UNKNOWN') AS district) FROM archive_incidents)
SELECT grouping(placed.month, placed.category, placed.district)::INTEGER AS level, coalesce(month, 'ALL') AS month,
    coalesce(category, 'ALL') AS category, coalesce(district, 'ALL') AS district,
    count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    arrests / total AS arrest_rate
FROM placed
GROUP BY CUBE (placed.month, placed.category, placed.district)
HAVING total > 0
