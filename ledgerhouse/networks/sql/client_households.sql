WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, account_id
    FROM current_dispositions
    WHERE client_id IS NOT NULL AND account_id IS NOT NULL
), connected (client_id, relative) AS (
    SELECT client_id, client_id FROM links
    UNION
    SELECT connected.client_id, other.client_id
    FROM connected
    JOIN links AS own ON own.client_id = relative
    JOIN links AS other USING (account_id)
), homes AS (
    SELECT client_id, min(relative) AS household_id, count(*) AS members FROM connected GROUP BY ALL
), totals AS (
    SELECT
        household_id,
        count(DISTINCT account_id) AS accounts,
        coalesce(sum(cents) FILTER (status IN ('C', 'D')), 0)::DOUBLE AS running_loan_amount
    FROM (SELECT DISTINCT household_id, account_id FROM homes JOIN links USING (client_id))
    LEFT JOIN exact_loans USING (account_id)
    GROUP BY ALL
)
SELECT * FROM homes JOIN totals USING (household_id)
