SELECT msg_offset, msg_key, timezone('UTC', epoch_ms(ms)) AS event_ts,
    if(ms IS NULL, NULL, 'record-timestamp') AS header_key, ms::VARCHAR AS header_value
FROM topic_incidents
