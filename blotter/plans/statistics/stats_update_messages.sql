SELECT msg_offset, concat_ws('_', month, category, district) AS msg_key,
    json_object(
        'Month', month, 'District', district, 'PrimaryDescription', category,
        'TotalCrimes', count(*) OVER so_far,
        'Arrests', count(*) FILTER (arrest) OVER so_far,
        'DomesticCrimes', count(*) FILTER (is_domestic) OVER so_far,
        'FBICrimes', count(*) FILTER (is_index) OVER so_far
    )::VARCHAR AS msg_value,
    count(*) OVER so_far AS total
FROM topic_incidents
WINDOW so_far AS (PARTITION BY month, category, district ORDER BY msg_offset)
