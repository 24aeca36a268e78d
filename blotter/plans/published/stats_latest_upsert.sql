SELECT month, category, district, total, arrests, domestic, index_crimes, msg_offset AS last_offset
FROM readable_stats
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY month, category, district)
