SELECT DISTINCT
    account_id,
    day AS accounting_date,
    count(*) OVER short AS transactions_30d,
    coalesce(sum(if(type = 'PRIJEM', cents, 0)) OVER short, 0)::DOUBLE AS credits_30d,
    coalesce(sum(if(type = 'VYDAJ', cents, 0)) OVER short, 0)::DOUBLE AS withdrawals_30d,
    count(*) OVER long AS transactions_90d,
    coalesce(sum(if(type = 'PRIJEM', cents, 0)) OVER long, 0)::DOUBLE AS credits_90d,
    coalesce(sum(if(type = 'VYDAJ', cents, 0)) OVER long, 0)::DOUBLE AS withdrawals_90d
FROM dated_postings
WINDOW
    short AS (PARTITION BY account_id ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING),
    long AS (PARTITION BY account_id ORDER BY day RANGE INTERVAL 89 DAYS PRECEDING)
