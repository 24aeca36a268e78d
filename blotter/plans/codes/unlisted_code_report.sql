WITH unlisted AS (
    SELECT offense_code, count(*) AS incidents, count(DISTINCT district) AS districts,
        timezone('UTC', epoch_ms(min(ms))) AS first_instant, timezone('UTC', epoch_ms(max(ms))) AS last_instant,
        translate(trim(offense_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM topic_incidents
    WHERE NOT is_listed
    GROUP BY offense_code
)
SELECT unlisted.* EXCLUDE (tidy), codes.offense_code AS likely_code, codes.category AS likely_category
FROM unlisted LEFT JOIN codes ON codes.offense_code = repeat('0', 4 - length(tidy)) || tidy
