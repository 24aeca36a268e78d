-- The relations that the definitions of the queries share, in DuckDB's dialect.
-- Moments are epoch milliseconds, and 604800000 of them make a week.
WITH sent_lines AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS send_no
    FROM incident_files
    WHERE line_no > 1 AND file_name LIKE 'part-%-%.csv'
),
all_lines AS NOT MATERIALIZED (
    SELECT 'topic' AS source, msg_offset, msg_key, broker_ts, msg_value AS line FROM incident_topic
    UNION ALL BY NAME
    SELECT 'files' AS source, file_name, line_no, line_text AS line FROM incident_files
),
keyed_lines AS NOT MATERIALIZED (
    SELECT *, if(h < 2147483648, h, h - 4294967296)::VARCHAR AS line_key
    FROM (
        SELECT *, flatten(list_transform(
            list_transform(regexp_extract_all(line, '(?s).'), lambda letter: unicode(letter)::BIGINT),
            lambda point: if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
        )) AS utf16, list_reduce(utf16, lambda so_far, unit: (31 * so_far + unit) % 4294967296, 0::BIGINT) AS h
        FROM all_lines
    )
),
split_lines AS NOT MATERIALIZED (
    SELECT *, CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END AS fields
    FROM all_lines
),
date_parts AS NOT MATERIALIZED (
    SELECT *, regexp_extract(
        fields[2],
        '^(\d{4})-(\d\d)-(\d\d)[Tt](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{0,9}))?)?(?:[Zz]|([+-])(\d\d):(\d\d))$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
    ) AS part
    FROM split_lines
    WHERE len(fields) >= 6
),
incidents AS NOT MATERIALIZED (
    SELECT source, msg_offset, msg_key, broker_ts, file_name, line_no, line,
        fields[1] AS incident_id, fields[2] AS date_text, fields[3] AS offense_code,
        lower(fields[4]) = 'true' AS arrest, lower(fields[5]) = 'true' AS is_domestic, fields[6] AS district,
        CASE WHEN part.y <> '' AND part.h < '24' AND part.mi < '60' AND part.s < '60'
            AND part.zone_mi < '60' AND part.zone_h || part.zone_mi <= '1800'
        THEN (TRY_CAST(concat_ws('-', part.y, part.mo, part.d) AS DATE) - DATE '1970-01-01') * 86400000
            + ('0' || part.h)::BIGINT * 3600000 + ('0' || part.mi)::BIGINT * 60000 + ('0' || part.s)::BIGINT * 1000
            + rpad(part.fraction, 3, '0')::BIGINT
            - if(part.sign = '-', -60000, 60000) * (('0' || part.zone_h)::BIGINT * 60 + ('0' || part.zone_mi)::BIGINT)
        END AS ms,
        CASE WHEN ms IS NULL THEN 'UNKNOWN' ELSE ('0' || part.y)::INTEGER || '-' || part.mo END AS month,
        floor(ms / 604800000)::BIGINT * 604800000 AS week,
        floor(epoch_us(broker_ts) / 1000)::BIGINT AS broker_ms,
        floor(broker_ms / 604800000)::BIGINT * 604800000 AS broker_week
    FROM date_parts
),
code_fields AS (
    SELECT 'plain' AS edition, line_no, string_split(rtrim(line_text, ','), ',') AS fields FROM code_lines
    UNION ALL
    SELECT 'revised', line_no, string_split(rtrim(line_text, ','), ',') FROM code_lines_revised
    UNION ALL
    SELECT 'quoted', line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    )
    FROM code_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
),
code_lists AS (
    SELECT edition, if(length(fields[1]) < 4, '0' || fields[1], fields[1]) AS offense_code, fields[2] AS category,
        fields[3] AS description, fields[4] AS index_code, fields[4] = 'I' AS is_index, line_no
    FROM code_fields
    WHERE line_no > 1 AND len(fields) = 4
    QUALIFY line_no = max(line_no) OVER (PARTITION BY edition, offense_code)
),
codes AS (SELECT * EXCLUDE (edition) FROM code_lists WHERE edition = 'plain'),
revised_codes AS (SELECT * EXCLUDE (edition) FROM code_lists WHERE edition = 'revised'),
quoted_codes AS (SELECT * EXCLUDE (edition) FROM code_lists WHERE edition = 'quoted'),
categorized AS NOT MATERIALIZED (
    SELECT incidents.*, coalesce(category, 'UNKNOWN') AS category, coalesce(is_index, false) AS is_index,
        codes.category IS NOT NULL AS is_listed
    FROM incidents LEFT JOIN codes USING (offense_code)
),
topic_incidents AS (SELECT * FROM categorized WHERE source = 'topic'),
file_incidents AS (SELECT * FROM categorized WHERE source = 'files' AND line_no > 1 AND file_name LIKE 'part-%-%.csv'),
timed_incidents AS (
    SELECT *, max(ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
    FROM topic_incidents
    WHERE ms IS NOT NULL
),
-- The incidents that came in time for their week, each with that week's counts up to and including itself.
kept_incidents AS (
    SELECT *, count(*) OVER so_far AS total, count(*) FILTER (is_index) OVER so_far AS index_crimes,
        index_crimes / total * 100 AS percentage
    FROM timed_incidents
    WHERE stream_ms IS NULL OR week + 604800000 > stream_ms
    WINDOW so_far AS (PARTITION BY district, week ORDER BY msg_offset)
),
archive_incidents AS (
    SELECT incident_archive.* EXCLUDE (domestic), domestic AS is_domestic,
        coalesce(category, 'UNKNOWN') AS category, coalesce(is_index, false) AS is_index,
        make_timestamp(epoch_us(event_ts)) AS utc, coalesce(strftime(utc, '%Y-%m'), 'UNKNOWN') AS month,
        floor(epoch_us(event_ts) / 604800000000)::BIGINT * 604800000 AS week
    FROM incident_archive LEFT JOIN codes USING (offense_code)
),
archive_weeks AS (
    SELECT district, week, count(*) AS total, count(*) FILTER (is_index) AS index_crimes,
        index_crimes / total * 100 AS percentage
    FROM archive_incidents
    WHERE district IS NOT NULL AND week IS NOT NULL
    GROUP BY district, week
),
located_incidents AS (
    SELECT * FROM archive_incidents
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
readable_stats AS (
    SELECT msg_offset, broker_ts, doc ->> 'Month' AS month, doc ->> 'District' AS district,
        doc ->> 'PrimaryDescription' AS category, TRY_CAST(doc ->> 'TotalCrimes' AS BIGINT) AS total,
        TRY_CAST(doc ->> 'Arrests' AS BIGINT) AS arrests, TRY_CAST(doc ->> 'DomesticCrimes' AS BIGINT) AS domestic,
        TRY_CAST(doc ->> 'FBICrimes' AS BIGINT) AS index_crimes
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM stats_topic)
    WHERE json_type(doc, ['Month', 'District', 'PrimaryDescription']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
        AND json_type(doc, ['TotalCrimes', 'Arrests', 'DomesticCrimes', 'FBICrimes']) <@ ['BIGINT', 'UBIGINT']
        AND total IS NOT NULL AND arrests IS NOT NULL AND domestic IS NOT NULL AND index_crimes IS NOT NULL
),
readable_alerts AS (
    SELECT msg_offset, broker_ts, doc ->> 'start' AS window_start, doc ->> 'end' AS window_end,
        doc ->> 'district' AS district, TRY_CAST(doc ->> 'fbiCrimes' AS BIGINT) AS index_crimes,
        TRY_CAST(doc ->> 'totalCrimes' AS BIGINT) AS total, TRY_CAST(doc ->> 'percentage' AS DOUBLE) AS percentage
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM alert_topic)
    WHERE json_type(doc, ['start', 'end', 'district']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
        AND json_type(doc, ['fbiCrimes', 'totalCrimes']) <@ ['BIGINT', 'UBIGINT']
        AND json_type(doc, 'percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND total IS NOT NULL AND index_crimes IS NOT NULL
)
