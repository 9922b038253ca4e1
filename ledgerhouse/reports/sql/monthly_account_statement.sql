WITH months AS (
    SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated_postings
    GROUP BY account_id
), totals AS (
    SELECT
        account_id, month,
        count(trans_id) AS transactions,
        coalesce(sum(cents) FILTER (type = 'PRIJEM'), 0)::DOUBLE AS credits,
        coalesce(sum(cents) FILTER (type = 'VYDAJ'), 0)::DOUBLE AS withdrawals,
        coalesce(sum(cents) FILTER (coalesce(type, '') NOT IN ('PRIJEM', 'VYDAJ')), 0)::DOUBLE AS other_value
    FROM months
    LEFT JOIN dated_postings USING (account_id, month)
    GROUP BY ALL
)
SELECT
    totals.account_id, month, transactions,
    lag(balance) OVER (PARTITION BY totals.account_id ORDER BY month) AS opening_balance,
    credits, withdrawals, other_value,
    balance AS closing_balance
FROM totals
ASOF LEFT JOIN day_closings ON day_closings.account_id = totals.account_id AND last_day(month) >= day
