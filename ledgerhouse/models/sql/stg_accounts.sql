SELECT account_id, district_id, coalesce(label, 'unknown') AS statement_issue_frequency, day AS date_created
FROM current_accounts
LEFT JOIN (VALUES
    ('POPLATEK MESICNE', 'monthly issuance'),
    ('POPLATEK TYDNE', 'weekly issuance'),
    ('POPLATEK PO OBRATU', 'issuance after transaction')
) AS labels (frequency, label) USING (frequency)
