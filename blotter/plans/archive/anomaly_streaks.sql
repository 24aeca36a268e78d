WITH starts AS (
    SELECT *, week - 604800000 IS DISTINCT FROM lag(week) OVER (PARTITION BY district ORDER BY week) AS is_first
    FROM archive_weeks
    WHERE percentage > 40
),
runs AS (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY district ORDER BY week) AS run FROM starts)
SELECT district, timezone('UTC', epoch_ms(min(week))) AS streak_start,
    timezone('UTC', epoch_ms(max(week) + 604800000)) AS streak_end, count(*) AS windows,
    sum(total)::BIGINT AS total, sum(index_crimes)::BIGINT AS index_crimes, max(percentage) AS peak_percentage
FROM runs
GROUP BY district, run
