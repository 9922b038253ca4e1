WITH runs AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS run FROM src_permanent_orders GROUP BY load_date
), seen AS (
    SELECT DISTINCT ON (order_id, run)
        order_id, run, load_date, struct_pack(account_id, bank_to, account_to, amount, k_symbol) AS terms
    FROM src_permanent_orders JOIN runs USING (load_date)
    ORDER BY order_id, run, line_no DESC
), opened AS (
    SELECT *
    FROM seen
    WHERE NOT EXISTS (
        SELECT 1 FROM seen AS earlier
        WHERE earlier.order_id = seen.order_id AND earlier.run = seen.run - 1
            AND earlier.terms IS NOT DISTINCT FROM seen.terms
    )
), endings AS (
    SELECT
        opened.order_id, opened.run,
        min(runs.load_date) AS valid_to,
        arg_min(if(later.order_id IS NULL, 'deleted', 'changed'), runs.run) AS end_reason
    FROM opened
    JOIN runs ON runs.run > opened.run
    LEFT JOIN seen AS later ON later.order_id = opened.order_id AND later.run = runs.run
    WHERE later.terms IS DISTINCT FROM opened.terms
    GROUP BY ALL
)
SELECT order_id, terms.*, load_date AS valid_from, valid_to, end_reason
FROM opened
LEFT JOIN endings USING (order_id, run)
