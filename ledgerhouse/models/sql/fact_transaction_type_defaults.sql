SELECT * REPLACE (
    coalesce(account_id, '') AS account_id,
    coalesce(transaction_date, DATE '1970-01-01') AS transaction_date,
    coalesce(transaction_amount, 0) AS transaction_amount,
    coalesce(account_balance_after_transaction, 0) AS account_balance_after_transaction,
    coalesce(bank_code, '') AS bank_code,
    coalesce(partner_account_id, '') AS partner_account_id,
    coalesce(district_id, 0) AS district_id,
    coalesce(primary_client_id, 0) AS primary_client_id
)
FROM fact_transaction
