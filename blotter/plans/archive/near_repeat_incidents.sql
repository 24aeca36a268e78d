WITH records AS (
    SELECT DISTINCT record_no, nullif(incident_id, '') AS id, category, epoch_us(event_ts) AS us, latitude, longitude
    FROM located_incidents
    WHERE is_index AND event_ts IS NOT NULL
)
SELECT own.record_no, own.category, count(other.record_no) AS forerunners,
    count(*) FILTER (own.latitude = other.latitude AND own.longitude = other.longitude) AS same_address,
    max([other.us, other.record_no])[2] AS latest_forerunner
FROM records AS own
LEFT JOIN records AS other ON own.category = other.category AND own.us - other.us BETWEEN 1 AND 14 * 86400000000
    AND coalesce(own.id <> other.id, true)
    AND sin(radians(own.latitude - other.latitude) / 2) ** 2 + cos(radians(own.latitude)) * cos(radians(other.latitude))
        * sin(radians(own.longitude - other.longitude) / 2) ** 2 <= sin(100 / 6371000) ** 2
GROUP BY own.record_no, own.category
