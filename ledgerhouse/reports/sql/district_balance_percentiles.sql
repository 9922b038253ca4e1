SELECT
    district_id, year,
    len(sorted) AS account_days,
    sorted[ceil(account_days * 10 / 100)::BIGINT] AS p10,
    sorted[ceil(account_days * 50 / 100)::BIGINT] AS p50,
    sorted[ceil(account_days * 90 / 100)::BIGINT] AS p90,
    sorted[ceil(account_days * 99 / 100)::BIGINT] AS p99
FROM (
    SELECT district_id, year(closing.day)::INT AS year, list(balance ORDER BY balance) AS sorted
    FROM day_closings AS closing
    JOIN current_accounts USING (account_id)
    WHERE district_id IS NOT NULL
    GROUP BY ALL
)
