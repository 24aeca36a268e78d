SELECT row_number() OVER (ORDER BY utc, record_no) AS send_no,
    array_to_string(list_transform([
        incident_id, strftime(utc, '%Y-%m-%dT%H:%M:%S.%gZ'), offense_code, ['False', 'True'][arrest::INTEGER + 1],
        ['False', 'True'][domestic::INTEGER + 1], district, com_area || '.0'
    ], lambda field: coalesce(field, '""')), ',') AS line_start,
    latitude, longitude
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(event_ts)) AS utc FROM incident_archive)
WHERE year(utc) BETWEEN 1 AND 9999 AND NOT regexp_matches(concat(incident_id, offense_code, district), '[,\r\n]')
