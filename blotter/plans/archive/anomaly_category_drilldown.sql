WITH categories AS (SELECT district, week, category, count(*) AS x FROM archive_incidents WHERE is_index GROUP BY ALL),
week_before AS (SELECT district, week + 604800000 AS week, category, x AS previous FROM categories)
SELECT district, timezone('UTC', epoch_ms(week)) AS window_start,
    row_number() OVER (PARTITION BY district, week ORDER BY x - coalesce(previous, 0) DESC, category)::INTEGER AS place,
    category, x AS index_crimes, coalesce(previous, 0) AS previous_index_crimes, x - coalesce(previous, 0) AS rise
FROM categories JOIN archive_weeks USING (district, week) LEFT JOIN week_before USING (district, week, category)
WHERE percentage > 40
QUALIFY place <= 3
