WITH compared AS (
    SELECT *, [ms::VARCHAR, offense_code, arrest::VARCHAR, is_domestic::VARCHAR, district] AS facts,
        facts IS DISTINCT FROM lag(facts) OVER own AS opens, coalesce(lag(is_index) OVER own, false) AS was_index,
        row_number() OVER own AS place, count(*) OVER (PARTITION BY incident_id) AS places
    FROM topic_incidents
    WHERE incident_id <> ''
    WINDOW own AS (PARTITION BY incident_id ORDER BY msg_offset)
)
SELECT incident_id, row_number() OVER later AS version_no, msg_offset AS from_offset,
    lead(msg_offset) OVER later AS to_offset, make_timestamp(ms * 1000) AS event_ts, offense_code, arrest,
    is_domestic AS domestic, district, coalesce(lead(place) OVER later, places + 1) - place AS messages,
    was_index AND NOT is_index AS downgraded
FROM compared
WHERE opens
WINDOW later AS (PARTITION BY incident_id ORDER BY msg_offset)
