WITH history AS (
    SELECT offense_code, count(*) AS incidents, count(DISTINCT month) FILTER (event_ts IS NOT NULL) AS months
    FROM archive_incidents
    GROUP BY offense_code
)
SELECT offense_code,
    CASE WHEN o.category IS NULL THEN 'added' WHEN n.category IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.category AS old_category, n.category AS new_category, o.is_index AS old_is_index, n.is_index AS new_is_index,
    coalesce(history.incidents, 0) AS incidents, coalesce(history.months, 0) AS months
FROM codes o FULL JOIN revised_codes n USING (offense_code) LEFT JOIN history USING (offense_code)
WHERE o.category IS DISTINCT FROM n.category OR o.is_index IS DISTINCT FROM n.is_index
