WITH lines AS (
    SELECT file_name, line_no, ms, district, file_name LIKE 'part-%-%.csv' AS selected,
        selected AND line_no > 1 AS is_sent
    FROM incident_files LEFT JOIN incidents USING (file_name, line_no)
)
SELECT file_name, selected, count(*) AS line_count, count(*) FILTER (is_sent) AS sent,
    count(district) FILTER (is_sent) AS incidents,
    timezone('UTC', epoch_ms(min(ms) FILTER (is_sent))) AS first_instant,
    timezone('UTC', epoch_ms(max(ms) FILTER (is_sent))) AS last_instant,
    bool_or(selected AND line_no = 1 AND ms IS NOT NULL) AS lost_first_row
FROM lines
GROUP BY file_name, selected
