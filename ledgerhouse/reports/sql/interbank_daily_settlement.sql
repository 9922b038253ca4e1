SELECT DISTINCT
    bank,
    day AS settlement_date,
    count(*) OVER same_day AS transfers,
    (sum(if(is_incoming, cents, 0)) OVER same_day)::DOUBLE AS incoming,
    (sum(if(is_incoming, 0, cents)) OVER same_day)::DOUBLE AS outgoing,
    (sum(if(is_incoming, cents, -cents)) OVER same_day)::DOUBLE AS net_position,
    (sum(if(is_incoming, cents, -cents)) OVER (PARTITION BY bank, month ORDER BY day))::DOUBLE AS month_to_date
FROM (SELECT *, operation = 'PREVOD Z UCTU' AS is_incoming FROM exact_transactions)
WHERE day IS NOT NULL AND amount IS NOT NULL AND bank <> '' AND operation IN ('PREVOD Z UCTU', 'PREVOD NA UCET')
WINDOW same_day AS (PARTITION BY bank, day)
