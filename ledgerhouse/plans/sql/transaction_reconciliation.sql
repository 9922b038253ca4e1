WITH every_row AS (
    SELECT
        day, account_id, amount,
        row_number() OVER (PARTITION BY trans_id ORDER BY load_date DESC, line_no DESC) AS age
    FROM src_transactions
    LEFT JOIN century_days
        ON digits = regexp_extract(date, '^([0-9]{6})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$', 1)
),
further_owners AS (
    SELECT account_id
    FROM current_dispositions
    WHERE type = 'OWNER'
    QUALIFY row_number() OVER (PARTITION BY account_id) > 1
),
entries (day, item, copies, amount) AS (
    SELECT day, unnest(['raw', 'superseded', 'owner_repeats', 'fact', 'left_out', 'daily']), 0, 0 FROM every_row
    UNION ALL SELECT day, 'raw', 1, amount FROM every_row
    UNION ALL SELECT day, 'superseded', 1, amount FROM every_row WHERE age > 1
    UNION ALL SELECT day, 'owner_repeats', 1, amount FROM every_row JOIN further_owners USING (account_id) WHERE age = 1
    UNION ALL SELECT transaction_date, 'fact', 1, transaction_amount FROM fact_transaction
    UNION ALL
    SELECT transaction_date, 'left_out', 1, transaction_amount
    FROM fact_transaction
    WHERE account_id IS NULL OR transaction_date IS NULL
    UNION ALL
    SELECT accounting_date, 'daily', number_of_transactions, absolute_transaction_value
    FROM fact_daily_account_closing_balance
)
SELECT
    date_trunc('month', day)::DATE AS month,
    item,
    sum(copies)::BIGINT AS row_count,
    sum(amount::VARCHAR::DECIMAL(26, 2))::DOUBLE AS amount
FROM entries
GROUP BY ALL
