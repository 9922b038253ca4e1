SELECT
    trans_id, account_id, day AS transaction_date,
    lag(trans_id) OVER ledger AS previous_trans_id,
    balance,
    (lag(balance_cents) OVER ledger + signed_cents)::DOUBLE AS expected_balance,
    (balance_cents - lag(balance_cents) OVER ledger - signed_cents)::DOUBLE AS gap
FROM dated_postings
WHERE amount IS NOT NULL AND balance IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY day, trans_id)
QUALIFY gap <> 0
