WITH paid AS (
    SELECT account_id, bank, account, cents::DECIMAL(18, 2) AS amount, month, count(*) AS payments
    FROM dated_postings
    WHERE operation = 'PREVOD NA UCET' AND bank <> '' AND account <> '' AND amount > 0
    GROUP BY ALL
), gaps AS (
    SELECT *, lag(month) OVER series + INTERVAL 1 MONTH IS DISTINCT FROM month AS starts
    FROM paid
    WINDOW series AS (PARTITION BY account_id, bank, account, amount ORDER BY month)
), runs AS (
    SELECT *, max(if(starts, month, NULL)) OVER series AS first_month
    FROM gaps
    WINDOW series AS (PARTITION BY account_id, bank, account, amount ORDER BY month)
)
SELECT
    account_id, bank, account, amount, first_month,
    max(month) AS last_month,
    count(*)::INT AS months,
    sum(payments)::BIGINT AS payments,
    EXISTS (
        SELECT 1 FROM current_orders WHERE account_id = runs.account_id AND bank_to = bank AND account_to = account
    ) AS has_order
FROM runs
GROUP BY account_id, bank, account, amount, first_month
HAVING count(*) >= 3
