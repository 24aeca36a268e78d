WITH lines AS (
    SELECT line, month, category, district, arrest, is_domestic, is_index,
        bool_or(source = 'files') AS in_files, bool_or(source = 'topic') AS in_topic
    FROM (SELECT * FROM file_incidents UNION ALL SELECT * FROM topic_incidents)
    GROUP BY ALL
)
SELECT month, category, district, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    count(*) FILTER (NOT in_files) AS live_only, count(*) FILTER (in_files AND in_topic) AS in_both
FROM lines
GROUP BY ALL
