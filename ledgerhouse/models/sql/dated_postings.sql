SELECT *
FROM exact_transactions
WHERE account_id IS NOT NULL AND day IS NOT NULL
