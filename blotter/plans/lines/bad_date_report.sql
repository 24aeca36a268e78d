SELECT msg_offset, incident_id, date_text, district
FROM topic_incidents
WHERE ms IS NULL
