WITH seen AS (
    SELECT DISTINCT ON (loan_id, load_date) * FROM src_loans ORDER BY loan_id, load_date, line_no DESC
), events AS (
    SELECT *, load_date AS run
    FROM seen
    LEFT JOIN loan_status_labels USING (status)
    LEFT JOIN century_days ON digits = regexp_extract(date, '^([0-9]{6})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$', 1)
    WINDOW runs AS (PARTITION BY loan_id ORDER BY load_date)
    QUALIFY row_number() OVER runs = 1 OR loan_status_update IS DISTINCT FROM lag(loan_status_update) OVER runs
), runs AS (
    SELECT DISTINCT run FROM events
), rights AS (
    SELECT DISTINCT ON (run, disp_id) *
    FROM runs JOIN src_disposition ON load_date <= run
    ORDER BY run, disp_id, load_date DESC, line_no DESC
), owners AS (
    SELECT DISTINCT ON (run, account_id) run, account_id, client_id
    FROM rights
    WHERE type = 'OWNER'
    ORDER BY run, account_id, disp_id
), homes AS (
    SELECT DISTINCT ON (run, client_id) run, client_id, district_id
    FROM runs JOIN src_clients ON load_date <= run
    ORDER BY run, client_id, load_date DESC, line_no DESC
)
SELECT
    md5(loan_id || '|' || run) AS loan_event_id,
    loan_id, day AS date_granted, account_id,
    amount AS amount_granted, duration AS loan_duration_months, payments AS monthly_payments_amount,
    loan_status_update, client_id AS primary_client_id, district_id,
    run AS loan_status_effective_from,
    lead(run) OVER (PARTITION BY loan_id ORDER BY run) AS loan_status_effective_to
FROM events
LEFT JOIN owners USING (run, account_id)
LEFT JOIN homes USING (run, client_id)
