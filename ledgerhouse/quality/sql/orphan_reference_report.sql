WITH checked (reference, value, found) AS (
    SELECT 'src_accounts.district_id', district_id::VARCHAR, district_id IN (SELECT district_id FROM current_districts)
    FROM current_accounts
    UNION ALL SELECT 'src_clients.district_id', district_id, district_id IN (SELECT district_id FROM current_districts)
    FROM current_clients
    UNION ALL SELECT 'src_disposition.client_id', client_id, client_id IN (SELECT client_id FROM src_clients)
    FROM current_dispositions
    UNION ALL SELECT 'src_disposition.account_id', account_id, account_id IN (SELECT account_id FROM src_accounts)
    FROM current_dispositions
    UNION ALL SELECT 'src_cards.disp_id', disp_id, disp_id IN (SELECT disp_id FROM src_disposition)
    FROM current_cards
    UNION ALL SELECT 'src_loans.account_id', account_id, account_id IN (SELECT account_id FROM src_accounts)
    FROM current_loans
    UNION ALL SELECT 'src_permanent_orders.account_id', account_id, account_id IN (SELECT account_id FROM src_accounts)
    FROM current_orders
    UNION ALL SELECT 'src_transactions.account_id', account_id, account_id IN (SELECT account_id FROM src_accounts)
    FROM current_transactions
)
SELECT
    reference,
    count(checked.reference) AS child_rows,
    count(checked.reference) - count(value) AS null_rows,
    count(value) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM unnest([
    'src_accounts.district_id', 'src_clients.district_id', 'src_disposition.client_id', 'src_disposition.account_id',
    'src_cards.disp_id', 'src_loans.account_id', 'src_permanent_orders.account_id', 'src_transactions.account_id'
]) AS expected (reference)
LEFT JOIN checked USING (reference)
GROUP BY ALL
