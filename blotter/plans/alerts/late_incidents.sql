SELECT msg_offset, incident_id, district, timezone('UTC', epoch_ms(ms)) AS event_ts,
    timezone('UTC', epoch_ms(week + 604800000)) AS window_end, timezone('UTC', epoch_ms(stream_ms)) AS stream_time
FROM timed_incidents
WHERE week + 604800000 <= stream_ms
