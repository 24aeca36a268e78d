WITH parts AS (
    SELECT month, category, district, total, arrests, domestic, index_crimes, total AS restored_total
    FROM readable_stats
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY month, category, district)
    UNION ALL
    SELECT month, category, district, 1, arrest::BIGINT, is_domestic::BIGINT, is_index::BIGINT, 0
    FROM topic_incidents
)
SELECT month, category, district, sum(total)::BIGINT AS total, sum(arrests)::BIGINT AS arrests,
    sum(domestic)::BIGINT AS domestic, sum(index_crimes)::BIGINT AS index_crimes,
    sum(restored_total)::BIGINT AS restored_total
FROM parts
GROUP BY month, category, district
