SELECT
    trans_id AS transaction_id,
    account_id,
    day AS transaction_date,
    coalesce(type_label, 'unknown') AS transaction_type,
    coalesce(operation_label, 'unknown') AS transaction_operation,
    amount AS transaction_amount,
    balance AS account_balance_after_transaction,
    coalesce(purpose_label, '') AS transaction_characterisation,
    bank AS bank_code,
    account AS partner_account_id
FROM current_transactions
LEFT JOIN (VALUES ('PRIJEM', 'credit'), ('VYDAJ', 'withdrawal')) AS types (type, type_label) USING (type)
LEFT JOIN operation_labels USING (operation)
LEFT JOIN (VALUES
    ('POJISTNE', 'insurance payment'),
    ('SLUZBY', 'payment for statement'),
    ('UROK', 'interest credited'),
    ('SANKC. UROK', 'sanction interest if negative balance'),
    ('SIPO', 'household'),
    ('DUCHOD', 'old' || chr(173) || 'age pension'), -- with a soft hyphen
    ('UVER', 'loan payment')
) AS purposes (k_symbol, purpose_label) USING (k_symbol)
