SELECT
    account_id,
    day AS accounting_date,
    count(*) AS number_of_transactions,
    last(balance ORDER BY trans_id) AS closing_balance,
    round(sum(value), 2)::DOUBLE AS absolute_transaction_value,
    round(sum(if(type = 'VYDAJ', -value, value)), 2)::DOUBLE AS net_transaction_value
FROM (SELECT *, amount::VARCHAR::DECIMAL(32, 8) AS value FROM dated_postings)
GROUP BY ALL
