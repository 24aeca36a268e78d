WITH plain AS (
    SELECT month, category, district, count(*) AS total, count(*) FILTER (is_index) AS index_crimes
    FROM topic_incidents
    GROUP BY ALL
),
quoted AS (
    SELECT month, coalesce(q.category, 'UNKNOWN') AS category, district,
        count(*) AS total, count(*) FILTER (q.is_index) AS index_crimes
    FROM topic_incidents LEFT JOIN quoted_codes q USING (offense_code)
    GROUP BY 1, 2, 3
)
SELECT month, category, district, coalesce(plain.total, 0) AS old_total, coalesce(quoted.total, 0) AS new_total,
    coalesce(plain.index_crimes, 0) AS old_index_crimes, coalesce(quoted.index_crimes, 0) AS new_index_crimes
FROM plain FULL JOIN quoted USING (month, category, district)
WHERE old_total <> new_total OR old_index_crimes <> new_index_crimes
