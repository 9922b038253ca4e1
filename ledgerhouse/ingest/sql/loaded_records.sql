SELECT file_id, line_no, source_name, load_date, texts
FROM checked_records
WHERE file_accepted AND reason IS NULL
