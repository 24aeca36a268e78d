SELECT msg_offset, incident_id, date_text, offense_code, arrest, is_domestic AS domestic, district
FROM topic_incidents
