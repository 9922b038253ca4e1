SELECT
    loan_id, day AS date_granted, account_id,
    amount_granted, loan_duration_months, monthly_payments_amount, loan_status_update
FROM current_loans AS loans (loan_id, account_id, date, amount_granted, loan_duration_months, monthly_payments_amount)
LEFT JOIN loan_status_labels USING (status)
