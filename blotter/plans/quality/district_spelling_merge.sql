WITH cleaned AS (
    SELECT *, regexp_extract(trim(district, ' '), '^([0-9]+)(\.0+)?$', 1) AS digits,
        CASE WHEN digits = '' THEN 'UNKNOWN' WHEN ltrim(digits, '0') = '' THEN '0' ELSE ltrim(digits, '0') END AS clean
    FROM file_incidents
)
SELECT month, clean AS district, count(*) AS total, count(*) FILTER (arrest) AS arrests,
    count(*) FILTER (is_domestic) AS domestic, count(*) FILTER (is_index) AS index_crimes,
    count(DISTINCT cleaned.district) AS spellings
FROM cleaned
GROUP BY month, clean
