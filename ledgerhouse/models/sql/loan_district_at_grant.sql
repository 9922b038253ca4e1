SELECT DISTINCT ON (loan_id)
    loan_id, day AS date_granted, holder.client_id AS primary_client_id, home.district_id AS district_at_grant,
    CASE
        WHEN home.load_date <= day THEN 'as_of' WHEN home.load_date > day THEN 'first_known' ELSE 'unknown'
    END AS basis
FROM current_loans
LEFT JOIN account_owners AS holder USING (account_id)
LEFT JOIN src_clients AS home ON home.client_id = holder.client_id AND day IS NOT NULL
ORDER BY loan_id, home.load_date > day, abs(home.load_date - day), home.line_no DESC
