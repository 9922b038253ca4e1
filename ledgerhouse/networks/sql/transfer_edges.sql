SELECT
    if(operation = 'PREVOD NA UCET', ['', account_id], [bank, account]) AS source,
    if(operation = 'PREVOD NA UCET', [bank, account], ['', account_id]) AS target,
    day,
    amount
FROM current_transactions
WHERE operation IN ('PREVOD NA UCET', 'PREVOD Z UCTU')
    AND account_id IS NOT NULL AND bank <> '' AND account <> '' AND amount > 0
