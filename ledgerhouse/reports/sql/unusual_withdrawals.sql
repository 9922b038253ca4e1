SELECT
    trans_id, account_id, day AS transaction_date, amount,
    count(*) OVER history AS prior_withdrawals,
    avg(cents) OVER history AS prior_mean
FROM dated_postings
WHERE type = 'VYDAJ' AND amount > 0
WINDOW history AS (
    PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY prior_withdrawals >= 10 AND cents * prior_withdrawals > 10 * sum(cents) OVER history
