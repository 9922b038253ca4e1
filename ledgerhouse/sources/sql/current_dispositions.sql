SELECT *
FROM src_disposition
QUALIFY row_number() OVER (PARTITION BY disp_id ORDER BY load_date DESC, line_no DESC) = 1
