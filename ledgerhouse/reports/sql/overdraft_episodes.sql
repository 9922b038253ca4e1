WITH overdrawn AS (
    SELECT low.*, recovered.day AS end_date
    FROM day_closings AS low
    ASOF LEFT JOIN (SELECT * FROM day_closings WHERE balance >= 0) AS recovered
        ON recovered.account_id = low.account_id AND low.day < recovered.day
    WHERE low.balance < 0
)
SELECT
    account_id,
    min(day) AS start_date,
    end_date,
    (end_date - min(day))::INT AS days_overdrawn,
    min(balance) AS lowest_balance,
    first(day ORDER BY balance, day) AS lowest_date
FROM overdrawn
GROUP BY account_id, end_date
