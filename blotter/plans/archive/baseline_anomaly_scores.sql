WITH based AS (
    SELECT now.district, now.week, now.total, now.index_crimes, coalesce(sum(past.total), 0)::BIGINT AS base_total,
        coalesce(sum(past.index_crimes), 0)::BIGINT AS base_index_crimes
    FROM archive_weeks now LEFT JOIN archive_weeks past
        ON past.district = now.district AND (now.week - past.week) // 604800000 BETWEEN 1 AND 26
    GROUP BY ALL
)
SELECT district, timezone('UTC', epoch_ms(week)) AS window_start, total, index_crimes, base_total, base_index_crimes,
    (index_crimes * base_total - total * base_index_crimes)
        / nullif(sqrt(total::HUGEINT * base_index_crimes * (base_total - base_index_crimes)), 0) AS score
FROM based
