SELECT
    account_id,
    district_id,
    max(posting.day) FILTER (coalesce(k_symbol, '') NOT IN ('UROK', 'SANKC. UROK', 'SLUZBY')) AS last_activity,
    ((SELECT max(day) FROM dated_postings) - coalesce(last_activity, own.day))::INT AS idle_days,
    last(balance ORDER BY posting.day, trans_id) FILTER (balance IS NOT NULL) AS last_balance
FROM current_accounts AS own
LEFT JOIN dated_postings AS posting USING (account_id)
GROUP BY account_id, district_id, own.day
HAVING idle_days >= 180
