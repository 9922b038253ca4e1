WITH seen AS (
    SELECT DISTINCT ON (loan_id, load_date) * FROM src_loans ORDER BY loan_id, load_date, line_no DESC
), checks AS (
    SELECT
        loan_id, date_trunc('quarter', day)::DATE AS vintage, age_months,
        last_day(day + to_months(age_months)) AS due
    FROM current_loans, unnest([3, 6, 12, 24, 36]) AS ages (age_months)
)
SELECT
    vintage, age_months,
    count(DISTINCT loan_id) AS loans,
    count(DISTINCT loan_id) FILTER (status IN ('B', 'D') AND load_date <= due) AS bad_loans,
    bad_loans / loans AS bad_rate
FROM checks
JOIN seen USING (loan_id)
WHERE due BETWEEN (SELECT min(load_date) FROM seen) AND (SELECT max(load_date) FROM seen)
GROUP BY vintage, age_months
