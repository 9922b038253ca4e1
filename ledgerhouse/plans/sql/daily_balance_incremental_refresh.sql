WITH newest AS (
    SELECT max(load_date) AS load_date
    FROM (
        SELECT load_date FROM src_transactions
        UNION SELECT load_date FROM src_disposition
        UNION SELECT load_date FROM src_clients
    )
), postings AS (
    SELECT DISTINCT ON (trans_id) *, amount::VARCHAR::DECIMAL(32, 8) AS value
    FROM src_transactions WHERE load_date < (FROM newest) ORDER BY trans_id, load_date DESC, line_no DESC
), rights AS (
    SELECT DISTINCT ON (disp_id) *
    FROM src_disposition WHERE load_date < (FROM newest) ORDER BY disp_id, load_date DESC, line_no DESC
), homes AS (
    SELECT DISTINCT ON (client_id) *
    FROM src_clients WHERE load_date < (FROM newest) ORDER BY client_id, load_date DESC, line_no DESC
), stored AS (
    SELECT postings.account_id, day, district_id, [
        count(*),
        last(balance ORDER BY trans_id),
        round(sum(value), 2)::DOUBLE,
        round(sum(if(postings.type = 'VYDAJ', -value, value)), 2)::DOUBLE
    ] AS measures
    FROM postings
    JOIN century_days ON digits = regexp_extract(date, '^([0-9]{6})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$', 1)
    LEFT JOIN rights ON rights.account_id = postings.account_id AND rights.type = 'OWNER'
    LEFT JOIN homes USING (client_id)
    GROUP BY ALL
)
SELECT fact.*, CASE
    WHEN measures IS NULL THEN 'inserted'
    WHEN measures IS DISTINCT FROM
        [number_of_transactions, closing_balance, absolute_transaction_value, net_transaction_value] THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM fact_daily_account_closing_balance AS fact
LEFT JOIN stored
    ON stored.account_id = fact.account_id AND day = accounting_date
    AND stored.district_id IS NOT DISTINCT FROM fact.district_id
