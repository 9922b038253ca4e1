SELECT *
FROM (VALUES
    ('VYBER KARTOU', 'credit card withdrawal'),
    ('VKLAD', 'credit in cash'),
    ('PREVOD Z UCTU', 'collection from another bank'),
    ('VYBER', 'withdrawal in cash'),
    ('PREVOD NA UCET', 'remittance to another bank')
) AS labels (operation, operation_label)
