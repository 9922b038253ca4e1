SELECT
    district_id, district_name, unemployment_rate_96,
    count(*) AS loans,
    sum(cents)::DOUBLE AS amount_granted,
    count(*) FILTER (status IN ('B', 'D')) AS bad_loans,
    sum(if(status IN ('B', 'D'), cents, 0))::DOUBLE AS bad_amount,
    avg((status IN ('B', 'D'))::INT) AS bad_rate
FROM exact_loans
LEFT JOIN account_owners USING (account_id)
LEFT JOIN current_districts USING (district_id)
WHERE status IN ('A', 'B', 'C', 'D')
GROUP BY ALL
