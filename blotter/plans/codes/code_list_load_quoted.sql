SELECT offense_code, category, description, index_code, is_index, line_no,
    offense_code NOT IN (SELECT offense_code FROM codes) AS recovered
FROM quoted_codes
