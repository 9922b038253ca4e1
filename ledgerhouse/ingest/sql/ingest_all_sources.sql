SELECT
    file_id, file.source_name, file.load_date,
    count(line_no) AS records,
    count(reason) AS malformed,
    coalesce(bool_and(file_accepted), true) AS accepted,
    count(*) FILTER (file_accepted AND reason IS NULL) AS rows_loaded
FROM file_headers AS file
LEFT JOIN checked_records USING (file_id)
GROUP BY ALL
