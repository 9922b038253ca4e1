WITH days AS (
    SELECT
        account_id, day AS accounting_date, count(*) AS transactions, arg_max(balance, trans_id) AS highest_id_balance,
        histogram(balance_cents::VARCHAR) AS afters,
        histogram((balance_cents - signed_cents)::VARCHAR) AS befores
    FROM dated_postings
    WHERE amount IS NOT NULL AND balance IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (afters, befores, ends),
    if(len(ends) = 1, ends[1]::DOUBLE, highest_id_balance) AS closing_balance,
    if(len(ends) = 1, 'chain', 'highest_id') AS method
FROM (SELECT *, [value FOR value IN map_keys(afters) IF afters[value] > coalesce(befores[value], 0)] AS ends FROM days)
