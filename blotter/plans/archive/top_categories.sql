SELECT month, district,
    row_number() OVER (PARTITION BY month, district ORDER BY count(*) DESC, category)::INTEGER AS place,
    category, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) / sum(count(*)) OVER (PARTITION BY month, district) AS fraction
FROM archive_incidents
WHERE event_ts IS NOT NULL AND district IS NOT NULL
GROUP BY month, district, category
QUALIFY place <= 3
