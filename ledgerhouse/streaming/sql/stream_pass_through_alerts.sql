SELECT
    incoming.trans_id AS in_trans_id,
    outgoing.trans_id AS out_trans_id,
    account_id,
    incoming.amount,
    incoming.day AS in_date,
    (outgoing.day - incoming.day)::INT AS days_held
FROM first_transactions AS incoming
JOIN first_transactions AS outgoing USING (account_id, cents)
WHERE incoming.operation = 'PREVOD Z UCTU' AND outgoing.operation = 'PREVOD NA UCET'
    AND least(incoming.amount, outgoing.amount) >= 10000 AND days_held BETWEEN 0 AND 3
