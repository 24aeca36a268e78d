SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS seq_no, make_timestamp(epoch_us(broker_ts))::DATE AS day,
    if(bool_or(make_timestamp(epoch_us(broker_ts)) >= '2023-10-15') OVER (ORDER BY msg_offset), 'live', 'backlog')
    AS phase, msg_key, msg_value, broker_ts
FROM incident_topic
