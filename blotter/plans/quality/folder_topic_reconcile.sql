WITH sides AS (
    SELECT line_text AS line, true AS is_file FROM sent_lines
    UNION ALL
    SELECT msg_value, false FROM incident_topic WHERE msg_value IS NOT NULL
),
counted AS (SELECT line, count(*) FILTER (is_file) AS f, count(*) FILTER (NOT is_file) AS t FROM sides GROUP BY line),
months AS (SELECT DISTINCT line, month FROM incidents)
SELECT coalesce(month, 'REJECTED') AS month, sum(least(f, t))::BIGINT AS matched,
    sum(f - least(f, t))::BIGINT AS only_in_files, sum(t - least(f, t))::BIGINT AS only_in_topic
FROM counted LEFT JOIN months USING (line)
GROUP BY 1
