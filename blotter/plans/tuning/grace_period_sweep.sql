WITH rated AS (
    SELECT *, coalesce(week + 604800000 + grace_hours::BIGINT * 3600000 > stream_ms, true) AS is_kept
    FROM (SELECT *, unnest([0, 1, 6, 24, 72, 168, 720]) AS grace_hours FROM timed_incidents)
),
weeks AS (
    SELECT grace_hours, count(*) AS total, count(*) FILTER (is_kept) AS n,
        n > 0 AND count(*) FILTER (is_kept AND is_index) / n * 100 > 40 AS raised,
        count(*) FILTER (is_index) / total * 100 > 40 AS anomalous
    FROM rated
    GROUP BY grace_hours, district, week
)
SELECT grace_hours, coalesce(sum(n), 0)::BIGINT AS kept, coalesce(sum(total - n), 0)::BIGINT AS dropped,
    count(*) FILTER (raised) AS flagged, count(*) FILTER (raised AND NOT anomalous) AS false_flags,
    count(*) FILTER (anomalous AND NOT raised) AS missed
FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS grace_hours) LEFT JOIN weeks USING (grace_hours)
GROUP BY grace_hours
