WITH messages AS (
    SELECT msg_offset, timezone('UTC', broker_ts)::DATE AS day,
        msg_offset > min(msg_offset) OVER (PARTITION BY msg_value) AS is_repeat
    FROM incident_topic
)
SELECT day, count(*) AS messages, count(*) - count(i.line) AS rejected, count(i.line) AS incidents,
    count(i.line) - count(i.ms) AS undated, count(*) FILTER (NOT i.is_listed) AS unlisted,
    count(*) FILTER (timed.week + 604800000 <= stream_ms) AS late, count(i.line) FILTER (is_repeat) AS repeated
FROM messages LEFT JOIN topic_incidents i USING (msg_offset) LEFT JOIN timed_incidents timed USING (msg_offset)
GROUP BY day
