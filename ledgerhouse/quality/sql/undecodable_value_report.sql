WITH transactions AS (
    SELECT * FROM current_transactions JOIN stg_transactions ON transaction_id = trans_id
), failures (field, raw_value, load_date) AS (
    SELECT 'src_transactions.type', type, load_date FROM transactions WHERE transaction_type = 'unknown'
    UNION ALL
    SELECT 'src_transactions.operation', operation, load_date FROM transactions WHERE transaction_operation = 'unknown'
    UNION ALL
    SELECT 'src_transactions.k_symbol', k_symbol, load_date FROM transactions WHERE transaction_characterisation = ''
    UNION ALL
    SELECT 'src_accounts.frequency', frequency, load_date
    FROM current_accounts JOIN stg_accounts USING (account_id) WHERE statement_issue_frequency = 'unknown'
    UNION ALL
    SELECT 'src_loans.status', status, load_date FROM current_loans ANTI JOIN loan_status_labels USING (status)
    UNION ALL SELECT 'src_transactions.date', date, load_date FROM current_transactions WHERE day IS NULL
    UNION ALL SELECT 'src_accounts.date', date, load_date FROM current_accounts WHERE day IS NULL
    UNION ALL SELECT 'src_loans.date', date, load_date FROM current_loans WHERE day IS NULL
    UNION ALL SELECT 'src_cards.issued', issued, load_date FROM current_cards WHERE day IS NULL
    UNION ALL
    SELECT 'src_clients.birth_number', birth_number, load_date
    FROM current_clients JOIN stg_clients USING (client_id) WHERE date_of_birth IS NULL
)
SELECT field, raw_value, count(*) AS row_count, max(load_date) AS latest_load_date
FROM failures
WHERE raw_value IS NOT NULL
GROUP BY ALL
