WITH arrivals AS (
    SELECT trans_id, min(load_date) AS arrival_date FROM src_transactions GROUP BY ALL
), due AS (
    SELECT day, min(load_date) AS due_load
    FROM century_days JOIN (SELECT DISTINCT load_date FROM src_transactions) ON load_date > day
    GROUP BY ALL
)
SELECT
    arrival_date, month,
    count(*) AS late_transactions,
    count(DISTINCT account_id) AS accounts,
    sum(coalesce(signed_cents, 0))::DOUBLE AS net_value,
    max(arrival_date - due_load)::INT AS max_days_late
FROM exact_transactions
JOIN arrivals USING (trans_id)
JOIN due USING (day)
WHERE arrival_date > due_load
GROUP BY ALL
