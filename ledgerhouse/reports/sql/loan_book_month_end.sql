WITH month_ends AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))) AS month_end
    FROM src_loans
), known AS (
    SELECT DISTINCT ON (month_end, loan_id) *
    FROM month_ends
    JOIN src_loans ON load_date <= month_end
    ORDER BY month_end, loan_id, load_date DESC, line_no DESC
)
SELECT
    month_end,
    if(status IN ('A', 'B', 'C', 'D'), status, 'unknown') AS status,
    count(*) AS loans,
    coalesce(sum(amount::VARCHAR::DECIMAL(26, 2)), 0)::DOUBLE AS amount_granted
FROM known
GROUP BY ALL
