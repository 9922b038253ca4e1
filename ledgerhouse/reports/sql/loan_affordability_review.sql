SELECT
    loan_id,
    loan.day AS date_granted,
    count(trans_id) AS transactions,
    count(*) FILTER (k_symbol = 'SANKC. UROK') AS sanctions,
    coalesce(sum(cents) FILTER (type = 'PRIJEM'), 0)::DOUBLE AS credits,
    coalesce(sum(cents) FILTER (type = 'VYDAJ'), 0)::DOUBLE AS withdrawals,
    min(balance) AS lowest_balance,
    last(balance ORDER BY posting.day, trans_id) FILTER (balance IS NOT NULL) AS last_balance,
    if(credits > 0, 6 * payments / credits, NULL) AS payment_burden
FROM current_loans AS loan
LEFT JOIN dated_postings AS posting
    ON posting.account_id = loan.account_id AND posting.day BETWEEN loan.day - 180 AND loan.day - 1
WHERE loan.account_id IS NOT NULL AND loan.day IS NOT NULL
GROUP BY loan_id, loan.day, payments
