SELECT 'dim_account' AS model, count(*) AS row_count, count(DISTINCT #1) AS distinct_ids, NULL::DOUBLE AS control_total
FROM dim_account
UNION ALL SELECT 'dim_client', count(*), count(DISTINCT #1), NULL FROM dim_client
UNION ALL SELECT 'dim_credit_card', count(*), count(DISTINCT #1), NULL FROM dim_credit_card
UNION ALL SELECT 'dim_demographic_district', count(*), count(DISTINCT #1), NULL FROM dim_demographic_district
UNION ALL SELECT 'dim_disposition', count(*), count(DISTINCT #1), NULL FROM dim_disposition
UNION ALL
SELECT 'fact_district_statistic', count(*), count(DISTINCT #1), coalesce(sum(number_of_committed_crimes), 0)
FROM fact_district_statistic
UNION ALL
SELECT
    'fact_transaction', count(*), count(DISTINCT #1),
    round(coalesce(sum(transaction_amount::VARCHAR::DECIMAL(32, 8)), 0), 2)
FROM fact_transaction
UNION ALL
SELECT
    'fact_daily_account_closing_balance', count(*), count(DISTINCT #1),
    coalesce(sum(absolute_transaction_value::DECIMAL(26, 2)), 0)
FROM fact_daily_account_closing_balance
