WITH mentioned AS (
    SELECT account_id FROM current_accounts
    UNION SELECT account_id FROM current_dispositions
    UNION SELECT account_id FROM current_transactions
    UNION SELECT account_id FROM current_loans
), counted AS (
    SELECT
        account_id,
        array(SELECT client_id FROM current_dispositions WHERE account_id = own.account_id AND type = 'OWNER') AS ids,
        (SELECT count(*) FROM current_transactions WHERE account_id = own.account_id) AS transactions,
        (SELECT count(*) FROM current_loans WHERE account_id = own.account_id) AS loans
    FROM mentioned AS own
    WHERE account_id IS NOT NULL
)
SELECT
    account_id,
    if(len(ids) = 0, 'no_owner', 'several_owners') AS problem,
    len(ids) AS owners,
    list_sort(list_distinct(ids)) AS owner_client_ids,
    transactions,
    loans,
    if(owners = 0, 0, transactions * (owners - 1)) AS surplus_fact_rows
FROM counted
WHERE len(ids) <> 1
