SELECT * EXCLUDE (load_date, line_no) RENAME (disp_id AS disposition_id)
FROM current_dispositions
