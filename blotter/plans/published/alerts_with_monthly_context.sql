WITH firsts AS (
    SELECT msg_offset, district, window_start, broker_ts AS alert_ts, window_start[:7] AS month
    FROM readable_alerts
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY district, window_start, window_end)
),
seen AS (
    SELECT firsts.msg_offset, arg_max(total, stats.msg_offset) AS n, arg_max(index_crimes, stats.msg_offset) AS x
    FROM firsts JOIN readable_stats stats USING (district, month)
    WHERE stats.broker_ts <= alert_ts
    GROUP BY firsts.msg_offset, category
)
SELECT firsts.*, count(n) AS categories, coalesce(sum(n), 0)::BIGINT AS month_total,
    coalesce(sum(x), 0)::BIGINT AS month_index_crimes
FROM firsts LEFT JOIN seen USING (msg_offset)
GROUP BY ALL
