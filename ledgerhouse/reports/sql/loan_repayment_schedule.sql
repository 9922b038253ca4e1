WITH instalments AS (
    SELECT loan_id, account_id, payments, range::INT AS instalment, last_day(day + to_months(instalment)) AS due_date
    FROM current_loans, range(1, least(duration, (SELECT max(load_date) FROM src_loans) - day) + 1)
    WHERE account_id IS NOT NULL AND payments > 0 AND duration > 0
        AND due_date <= (SELECT max(load_date) FROM src_loans)
), owing AS (
    SELECT *, sum(payments::VARCHAR::DECIMAL(26, 2)) OVER (PARTITION BY account_id ORDER BY due_date, loan_id) AS owed
    FROM instalments
), repayments AS (
    SELECT account_id, day, sum(cents) OVER (PARTITION BY account_id ORDER BY day) AS repaid
    FROM dated_postings
    WHERE k_symbol = 'UVER' AND type = 'VYDAJ' AND amount > 0
)
SELECT
    loan_id, instalment, due_date, payments AS amount_due,
    min(day) AS paid_date,
    min(greatest(day - due_date, 0)) FILTER (day IS NOT NULL)::INT AS days_late
FROM owing
LEFT JOIN repayments ON repayments.account_id = owing.account_id AND repaid >= owed
GROUP BY ALL
