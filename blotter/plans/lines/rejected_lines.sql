SELECT msg_offset, line AS msg_value, if(line IS NULL, 'null_value', 'too_few_fields') AS reason,
    len(fields)::INTEGER AS field_count
FROM split_lines
WHERE source = 'topic' AND (line IS NULL OR len(fields) < 6)
