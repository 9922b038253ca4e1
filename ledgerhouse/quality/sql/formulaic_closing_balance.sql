SELECT DISTINCT ON (account_id, day)
    account_id,
    day AS accounting_date,
    (sum(coalesce(signed_cents, 0)) OVER (PARTITION BY account_id, day))::DOUBLE AS net_value,
    (sum(coalesce(signed_cents, 0)) OVER so_far)::DOUBLE AS computed_balance,
    balance AS reported_balance,
    (balance_cents - sum(coalesce(signed_cents, 0)) OVER so_far)::DOUBLE AS difference
FROM dated_postings
WINDOW so_far AS (PARTITION BY account_id ORDER BY day)
ORDER BY account_id, day, trans_id DESC
