SELECT
    year,
    ['district', 'region', NULL, 'bank'][grouping(region, district_id) + 1] AS level,
    region, district_id,
    count(*) AS transactions,
    count(DISTINCT account_id) AS accounts,
    coalesce(sum(cents) FILTER (type = 'PRIJEM'), 0)::DOUBLE AS credits,
    coalesce(sum(cents) FILTER (type = 'VYDAJ'), 0)::DOUBLE AS withdrawals
FROM (SELECT *, year(day)::INT AS year FROM dated_postings)
LEFT JOIN account_owners USING (account_id)
LEFT JOIN current_districts USING (district_id)
GROUP BY year, ROLLUP (region, district_id)
