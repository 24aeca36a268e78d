SELECT district, latitude, longitude, count(*) AS incidents,
    sum(count(*)) OVER (PARTITION BY district)::BIGINT AS district_total
FROM located_incidents
WHERE district IS NOT NULL
GROUP BY district, latitude, longitude
QUALIFY count(*) * 100 >= district_total
