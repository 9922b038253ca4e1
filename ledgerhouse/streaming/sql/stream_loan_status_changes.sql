WITH events AS (
    SELECT loan_id, loan_status_effective_from AS load_date, coalesce(status, 'unknown') AS status
    FROM fact_loan_event
    LEFT JOIN loan_status_labels USING (loan_status_update)
)
SELECT
    *,
    lag(status) OVER loan AS previous_status,
    (load_date - lag(load_date) OVER loan)::INT AS days_since_change,
    status IN ('B', 'D') AND coalesce(previous_status, '') NOT IN ('B', 'D') AS new_arrears
FROM events
WINDOW loan AS (PARTITION BY loan_id ORDER BY load_date)
