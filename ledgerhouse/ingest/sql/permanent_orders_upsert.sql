WITH merged AS (
    SELECT DISTINCT ON (order_id) *
    FROM (
        SELECT * FROM current_orders
        UNION ALL
        SELECT
            texts['order_id']::BIGINT, texts['account_id'], texts['bank_to'], texts['account_to'],
            texts['amount']::DOUBLE, texts['k_symbol'], load_date, line_no
        FROM loaded_records
        WHERE source_name = 'order'
    )
    ORDER BY order_id, load_date DESC, line_no DESC
), same AS (
    SELECT * EXCLUDE (load_date, line_no) FROM merged
    INTERSECT
    SELECT * EXCLUDE (load_date, line_no) FROM current_orders
)
SELECT * EXCLUDE (line_no), CASE
    WHEN order_id IN (SELECT order_id FROM same) THEN 'unchanged'
    WHEN order_id IN (SELECT order_id FROM current_orders) THEN 'updated'
    ELSE 'inserted'
END AS action
FROM merged
