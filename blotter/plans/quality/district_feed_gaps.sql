SELECT district, broker_ts AS silent_from,
    lead(broker_ts) OVER (PARTITION BY district ORDER BY broker_ts) AS silent_until
FROM (SELECT DISTINCT district, broker_ts FROM topic_incidents)
QUALIFY epoch_us(coalesce(silent_until, max(broker_ts) OVER ())) - epoch_us(broker_ts) > 86400000000
