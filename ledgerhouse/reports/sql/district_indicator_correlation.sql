WITH shares AS (
    SELECT
        district_id, year(day) AS year,
        count(DISTINCT account_id) FILTER (balance < 0) / count(DISTINCT account_id) AS share
    FROM dated_postings
    JOIN account_owners USING (account_id)
    WHERE balance IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT *
    FROM unnest([1995, 1996]) AS years (year),
        unnest(['unemployment_rate', 'crimes_per_1000', 'average_salary']) AS indicators (indicator)
), points AS (
    SELECT year, indicator, share, CASE indicator
        WHEN 'unemployment_rate' THEN if(year = 1995, unemployment_rate_95, unemployment_rate_96)
        WHEN 'crimes_per_1000' THEN if(year = 1995, num_crimes_95, num_crimes_96) * 1000 / nullif(num_inhabitants, 0)
        ELSE average_salary
    END AS value
    FROM wanted
    JOIN shares USING (year)
    JOIN current_districts USING (district_id)
    WHERE value IS NOT NULL
)
SELECT
    year, indicator,
    count(value) AS districts,
    if(count(DISTINCT share) > 1 AND count(DISTINCT value) > 1, corr(share, value), NULL) AS correlation
FROM wanted
LEFT JOIN points USING (year, indicator)
GROUP BY ALL
