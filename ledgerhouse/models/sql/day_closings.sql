SELECT DISTINCT ON (account_id, day) account_id, day, balance, balance_cents
FROM dated_postings
WHERE balance IS NOT NULL
ORDER BY account_id, day, trans_id DESC
