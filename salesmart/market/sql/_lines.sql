SELECT folder, file_name, line_no, regexp_replace(line_text, '\r$', '') AS line_text FROM landing_lines
