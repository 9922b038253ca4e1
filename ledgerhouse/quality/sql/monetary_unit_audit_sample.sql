WITH laid_out AS (
    SELECT *, sum(cents) OVER (ORDER BY trans_id) AS reached FROM exact_transactions WHERE amount > 0
), points AS (
    SELECT unnest(generate_series(500000, floor(max(reached))::BIGINT, 1000000)) AS point FROM laid_out
)
SELECT trans_id, account_id, amount, reached::DOUBLE AS cumulative_amount, count(*) AS hits
FROM laid_out
JOIN points ON point > reached - cents AND point <= reached
GROUP BY ALL
