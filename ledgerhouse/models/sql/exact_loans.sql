SELECT *, coalesce(amount::VARCHAR::DECIMAL(26, 2), 0) AS cents
FROM current_loans
