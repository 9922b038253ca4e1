SELECT file_id, source_name, load_date, if(list_unique(fields) = list_count(fields), fields, NULL) AS names
FROM landed_files
JOIN split_texts USING (file_id)
WHERE line_no IS NULL AND source_name IN (SELECT source_name FROM declared_columns)
