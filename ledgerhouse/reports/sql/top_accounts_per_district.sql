WITH yearly AS (
    SELECT district_id, year(posting.day)::INT AS year, account_id, sum(abs(cents)) AS total
    FROM dated_postings AS posting
    JOIN current_accounts USING (account_id)
    WHERE district_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    district_id, year,
    (row_number() OVER (PARTITION BY district_id, year ORDER BY total DESC, account_id))::INT AS place,
    account_id,
    total::DOUBLE AS turnover,
    turnover / (sum(total) OVER (PARTITION BY district_id, year))::DOUBLE AS district_share
FROM yearly
WHERE total > 0
QUALIFY place <= 10
