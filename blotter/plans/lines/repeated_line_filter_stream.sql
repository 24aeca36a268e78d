SELECT msg_offset, msg_key, msg_value, broker_ts
FROM incident_topic
WHERE msg_value IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY msg_value)
