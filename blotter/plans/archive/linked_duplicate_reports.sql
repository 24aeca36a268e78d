WITH RECURSIVE links AS (
    SELECT record_no AS a, min(record_no) OVER (PARTITION BY incident_id) AS b
    FROM incident_archive
    WHERE incident_id <> ''
    UNION
    SELECT record_no, min(record_no) OVER (PARTITION BY event_ts, offense_code, latitude, longitude)
    FROM located_incidents
    WHERE event_ts IS NOT NULL AND offense_code IS NOT NULL
),
both_ways AS MATERIALIZED (SELECT a, b FROM links WHERE a <> b UNION ALL SELECT b, a FROM links WHERE a <> b),
-- Every record passes the least number that it has heard of along its links, until nothing changes.
cases(record_no, case_no) USING KEY (record_no) AS (
    SELECT DISTINCT record_no, record_no FROM incident_archive
    UNION ALL
    SELECT b, min(news.case_no)
    FROM cases news JOIN both_ways ON a = news.record_no JOIN recurring.cases known ON known.record_no = b
    WHERE news.case_no < known.case_no
    GROUP BY b
)
SELECT record_no, case_no, count(*) OVER whole AS case_size, record_no = max(record_no) OVER whole AS is_current
FROM cases
WINDOW whole AS (PARTITION BY case_no)
