WITH totals AS (
    SELECT month, category, district, year(utc) AS year, year(utc) * 12 + month(utc) AS number, count(*) AS total
    FROM archive_incidents
    WHERE event_ts IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
)
SELECT now.month, category, district, now.total,
    coalesce(max(past.total) FILTER (past.number = now.number - 1), 0) AS previous_month,
    coalesce(max(past.total) FILTER (past.number = now.number - 12), 0) AS previous_year,
    sum(past.total) FILTER (past.year = now.year)::BIGINT AS year_to_date,
    sum(past.total) FILTER (past.number > now.number - 12)::BIGINT AS last_twelve,
    (now.total - previous_year) / nullif(previous_year, 0) AS yearly_change
FROM totals now JOIN totals past USING (category, district)
WHERE now.number - past.number BETWEEN 0 AND 12
GROUP BY now.month, category, district, now.total
