WITH cohorts AS (
    SELECT
        account_id,
        date_trunc('month', day)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_accounts
    FROM current_accounts
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    cohort_accounts,
    count(DISTINCT account_id) AS active_accounts,
    active_accounts / cohort_accounts AS active_share
FROM cohorts
JOIN dated_postings USING (account_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_accounts
