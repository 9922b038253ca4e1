WITH private AS (
    SELECT *
    FROM (
        SELECT DISTINCT account_id, bank, account
        FROM current_transactions
        WHERE account_id IS NOT NULL AND bank <> '' AND account <> ''
    )
    QUALIFY count(*) OVER (PARTITION BY bank, account) <= 50
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS partners FROM private
)
SELECT
    a.account_id AS account_a,
    b.account_id AS account_b,
    count(*) AS shared_partners,
    count(*) / (a.partners + b.partners - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b USING (bank, account)
WHERE a.account_id < b.account_id
GROUP BY account_a, account_b, a.partners, b.partners
HAVING count(*) >= 2
