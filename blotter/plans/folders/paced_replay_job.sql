SELECT file_name, if(2 * row_number() OVER by_name <= count(*) OVER () + 1, 1, 2) AS run_no, sent, key_sum,
    if(sent > 0, sum(sent) OVER by_name - sent + 1, NULL)::BIGINT AS first_send_no
FROM (
    SELECT file_name, count(*) FILTER (line_no > 1) AS sent,
        coalesce(sum(line_key::BIGINT) FILTER (line_no > 1), 0)::BIGINT AS key_sum
    FROM keyed_lines
    WHERE source = 'files'
    GROUP BY file_name
)
WINDOW by_name AS (ORDER BY file_name)
