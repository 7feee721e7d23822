SELECT line_id, file_name, line, reason, bad_column FROM ({{csv_verdicts}}) WHERE reason IS NOT NULL
