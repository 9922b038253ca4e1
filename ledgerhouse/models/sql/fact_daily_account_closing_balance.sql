SELECT
    account_id, transaction_date AS accounting_date, district_id,
    count(*) AS number_of_transactions,
    last(account_balance_after_transaction ORDER BY transaction_id) AS closing_balance,
    round(sum(value), 2)::DOUBLE AS absolute_transaction_value,
    round(sum(if(transaction_type = 'withdrawal', -value, value)), 2)::DOUBLE AS net_transaction_value
FROM (SELECT *, transaction_amount::VARCHAR::DECIMAL(32, 8) AS value FROM fact_transaction)
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
