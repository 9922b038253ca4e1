SELECT
    order_id,
    count(trans_id) AS payments,
    count(*) FILTER (cents = standing.amount::VARCHAR::DECIMAL(26, 2)) AS exact_payments,
    coalesce(sum(cents), 0)::DOUBLE AS paid_total,
    min(day) AS first_paid,
    max(day) AS last_paid,
    (date_diff('month', first_paid, last_paid) + 1 - count(DISTINCT month))::INT AS missed_months
FROM current_orders AS standing
LEFT JOIN dated_postings AS payment
    ON operation = 'PREVOD NA UCET' AND payment.account_id = standing.account_id
    AND bank = bank_to AND account = account_to
GROUP BY order_id
