SELECT offense_code, category, description, index_code, is_index, line_no
FROM codes
