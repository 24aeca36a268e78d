WITH weeks AS (
    SELECT min_total, district, bool_or(total >= min_total AND percentage > 40) AS was_alerted,
        arg_max(percentage, total) > 40 AS anomalous
    FROM (SELECT *, unnest([1, 5, 20, 100]) AS min_total FROM kept_incidents)
    GROUP BY min_total, district, week
)
SELECT min_total, district, count(*) AS windows, count(*) FILTER (was_alerted) AS alerted,
    count(*) FILTER (was_alerted AND NOT anomalous) AS false_alerts,
    count(*) FILTER (anomalous AND NOT was_alerted) AS missed
FROM weeks
GROUP BY ALL
