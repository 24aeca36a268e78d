SELECT file_name, line_no, send_no, line_key AS msg_key, line_text AS msg_value
FROM sent_lines JOIN keyed_lines USING (file_name, line_no)
