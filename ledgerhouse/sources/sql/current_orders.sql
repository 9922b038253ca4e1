SELECT *
FROM src_permanent_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, line_no DESC) = 1
