WITH held AS (
    SELECT district_id, closing.*, lead(closing.day) OVER (PARTITION BY account_id ORDER BY closing.day) AS replaced
    FROM day_closings AS closing
    JOIN current_accounts USING (account_id)
)
SELECT
    district_id, balance_date,
    count(*) AS accounts,
    sum(balance_cents)::DOUBLE AS total_balance,
    count(*) FILTER (balance < 0) AS overdrawn_accounts
FROM (SELECT DISTINCT district_id, day AS balance_date FROM held)
JOIN held USING (district_id)
WHERE day <= balance_date AND balance_date < coalesce(replaced, DATE '9999-12-31')
GROUP BY ALL
