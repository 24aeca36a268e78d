WITH from_topic AS (
    SELECT incident_id, timezone('UTC', epoch_ms(ms)) AS event_ts, offense_code, arrest, is_domestic AS domestic,
        district
    FROM topic_incidents
    WHERE incident_id <> ''
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY incident_id)
),
from_archive AS (
    SELECT incident_id, event_ts, offense_code, arrest, domestic, district
    FROM incident_archive
    WHERE incident_id <> ''
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY record_no DESC) = 1
)
SELECT *, if(incident_id IN (SELECT incident_id FROM from_archive), 'updated', 'inserted') AS action FROM from_topic
UNION ALL
SELECT *, 'kept' FROM from_archive ANTI JOIN from_topic USING (incident_id)
