SELECT file_id, line_no, source_name, line_text, reason, bad_column, file_accepted
FROM checked_records
WHERE reason IS NOT NULL
