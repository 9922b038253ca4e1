SELECT
    day - (isodow(day) - 1)::INT AS week_start,
    coalesce(operation_label, 'unknown') AS transaction_operation,
    count(*) AS transactions,
    coalesce(sum(cents), 0)::DOUBLE AS total_amount,
    max(amount) AS largest_amount
FROM first_transactions
LEFT JOIN operation_labels USING (operation)
GROUP BY ALL
