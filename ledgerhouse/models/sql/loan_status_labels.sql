SELECT *
FROM (VALUES
    ('A', 'contract finished, no problems'),
    ('B', 'contract finished, loan not payed'),
    ('C', 'running contract, OK so far'),
    ('D', 'running contract, client in debt')
) AS labels (status, loan_status_update)
