SELECT *
FROM src_clients
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY load_date DESC, line_no DESC) = 1
