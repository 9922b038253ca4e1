-- Going through text rounds the decimal that was meant, not its nearest double.
SELECT
    *,
    amount::VARCHAR::DECIMAL(26, 2) AS cents,
    if(type = 'VYDAJ', -cents, cents) AS signed_cents,
    balance::VARCHAR::DECIMAL(26, 2) AS balance_cents,
    date_trunc('month', day)::DATE AS month
FROM current_transactions
