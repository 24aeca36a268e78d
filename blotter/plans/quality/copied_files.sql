WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, count(*) AS line_count
    FROM sent_lines
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original, line_count
FROM contents
QUALIFY file_name <> original
