WITH categories AS (
    SELECT month, district, arg_max(total, msg_offset) AS final,
        coalesce(arg_max(total, msg_offset) FILTER (strftime(timezone('UTC', broker_ts), '%Y-%m') <= month), 0) AS early
    FROM readable_stats
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY month, category, district
)
SELECT month, district, sum(early)::BIGINT AS month_end_total, sum(final)::BIGINT AS final_total,
    count(*) FILTER (early <> final) AS revised_categories
FROM categories
GROUP BY month, district
