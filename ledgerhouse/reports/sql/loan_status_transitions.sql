WITH spells AS (
    SELECT
        loan_id, coalesce(status, 'unknown') AS status,
        loan_status_effective_from AS began, loan_status_effective_to AS ended
    FROM fact_loan_event
    LEFT JOIN loan_status_labels USING (loan_status_update)
), counted AS (
    SELECT
        year(later.began)::INT AS year, earlier.status AS from_status, later.status AS to_status,
        count(*) AS transitions, avg(later.began - earlier.began) AS mean_days_before
    FROM spells AS earlier
    JOIN spells AS later ON later.loan_id = earlier.loan_id AND later.began = earlier.ended
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY year, from_status) AS share
FROM counted
