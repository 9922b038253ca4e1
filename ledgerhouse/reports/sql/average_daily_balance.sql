WITH days AS (
    SELECT
        account_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM day_closings), INTERVAL 1 DAY))::DATE AS day
    FROM day_closings
    GROUP BY account_id
)
SELECT
    account_id,
    date_trunc('month', days.day)::DATE AS month,
    count(*)::INT AS days,
    avg(balance_cents) AS average_balance,
    min(balance_cents)::DOUBLE AS lowest_balance,
    count(*) FILTER (balance_cents < 0)::INT AS overdrawn_days
FROM days
ASOF JOIN day_closings USING (account_id, day)
GROUP BY ALL
