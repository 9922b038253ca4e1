WITH owned AS (
    SELECT DISTINCT client_id AS owner, account_id FROM current_dispositions WHERE type = 'OWNER'
), last_balances AS (
    SELECT account_id, arg_max(balance_cents, day) AS balance FROM day_closings GROUP BY ALL
)
SELECT
    client_id,
    (SELECT count(account_id) FROM owned WHERE owner = client_id) AS owned_accounts,
    (
        SELECT count(DISTINCT account_id) FROM current_dispositions
        WHERE client_id = client.client_id AND type = 'DISPONENT'
    ) AS signing_accounts,
    (
        SELECT count(*) FROM current_dispositions JOIN current_cards USING (disp_id) WHERE client_id = client.client_id
    ) AS cards,
    (SELECT count(*) FROM owned JOIN current_loans USING (account_id) WHERE owner = client_id) AS loans,
    (
        SELECT count(*) FROM owned JOIN current_loans USING (account_id)
        WHERE owner = client_id AND status IN ('B', 'D')
    ) AS bad_loans,
    (
        SELECT coalesce(sum(amount::VARCHAR::DECIMAL(26, 2)), 0)::DOUBLE
        FROM owned JOIN current_orders USING (account_id) WHERE owner = client_id
    ) AS standing_order_total,
    (
        SELECT coalesce(sum(balance), 0)::DOUBLE
        FROM owned JOIN last_balances USING (account_id) WHERE owner = client_id
    ) AS total_balance,
    (SELECT max(day) FROM owned JOIN dated_postings USING (account_id) WHERE owner = client_id) AS last_transaction_date
FROM current_clients AS client
