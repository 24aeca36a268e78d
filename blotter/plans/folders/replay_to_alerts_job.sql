WITH timed AS (
    SELECT *, max(ms) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
    FROM file_incidents
    WHERE ms IS NOT NULL
),
kept AS (
    SELECT *, count(*) OVER so_far AS n, count(*) FILTER (is_index) OVER so_far AS x
    FROM timed
    WHERE stream_ms IS NULL OR week + 604800000 > stream_ms
    WINDOW so_far AS (PARTITION BY district, week ORDER BY file_name, line_no)
)
SELECT district, strftime(epoch_ms(week), '%Y-%m-%dT%H:%M:%SZ') AS window_start, count(*) AS alerts,
    arg_min(file_name, n) AS first_file, arg_min(line_no, n) AS first_line_no, max(n) AS total, max(x) AS index_crimes
FROM kept
WHERE x / n * 100 > 40
GROUP BY district, week
