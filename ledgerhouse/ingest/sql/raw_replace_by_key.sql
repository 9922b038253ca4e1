SELECT * EXCLUDE (day)
FROM current_transactions
