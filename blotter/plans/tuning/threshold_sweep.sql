WITH counts AS (
    SELECT window_days, district, count(*) AS total, count(*) FILTER (is_index) / count(*) * 100 AS percentage
    FROM (SELECT *, unnest([1, 7, 14, 30]) AS window_days FROM file_incidents WHERE ms IS NOT NULL)
    GROUP BY window_days, district, floor(ms / (window_days::BIGINT * 86400000))
),
settings AS (SELECT *, unnest([30, 40, 50, 60]) AS threshold FROM (SELECT unnest([1, 7, 14, 30]) AS window_days))
SELECT window_days, threshold, count(total) AS windows, count(*) FILTER (percentage > threshold) AS anomalies,
    count(DISTINCT district) FILTER (percentage > threshold) AS districts,
    coalesce(sum(total) FILTER (percentage > threshold), 0)::BIGINT AS incidents
FROM settings LEFT JOIN counts USING (window_days)
GROUP BY window_days, threshold
