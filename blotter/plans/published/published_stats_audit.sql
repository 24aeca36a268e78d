WITH chained AS (
    SELECT *, lag(total, 1, 0) OVER (PARTITION BY month, category, district ORDER BY msg_offset) AS previous_total
    FROM readable_stats
)
SELECT msg_offset, month, category, district, previous_total, total,
    CASE WHEN total = previous_total THEN 'repeat' WHEN total < previous_total THEN 'fall' ELSE 'gap' END AS kind
FROM chained
WHERE total <> previous_total::HUGEINT + 1
