WITH raw AS (
    SELECT 'src_accounts' AS table_name, account_id AS id, * FROM src_accounts
    UNION ALL BY NAME SELECT 'src_cards' AS table_name, card_id AS id, * FROM src_cards
    UNION ALL BY NAME SELECT 'src_clients' AS table_name, client_id AS id, * FROM src_clients
    UNION ALL BY NAME SELECT 'src_disposition' AS table_name, disp_id AS id, * FROM src_disposition
    UNION ALL BY NAME
    SELECT 'src_demographic_district' AS table_name, district_id AS id, * FROM src_demographic_district
    UNION ALL BY NAME SELECT 'src_loans' AS table_name, loan_id AS id, * FROM src_loans
    UNION ALL BY NAME SELECT 'src_permanent_orders' AS table_name, order_id AS id, * FROM src_permanent_orders
    UNION ALL BY NAME SELECT 'src_transactions' AS table_name, trans_id AS id, * FROM src_transactions
), seen AS (
    SELECT DISTINCT ON (table_name, id, load_date)
        table_name, id, load_date, struct_pack(*COLUMNS(* EXCLUDE (load_date, line_no))) AS content
    FROM raw
    ORDER BY table_name, id, load_date, line_no DESC
), judged AS (
    SELECT *, CASE
        WHEN row_number() OVER loads = 1 THEN 'new'
        WHEN content IS DISTINCT FROM lag(content) OVER loads THEN 'changed'
        ELSE 'unchanged'
    END AS verdict
    FROM seen
    WINDOW loads AS (PARTITION BY table_name, id ORDER BY load_date)
), loads AS (
    SELECT
        table_name, load_date, count(*) AS raw_rows,
        lead(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS next_load
    FROM raw
    GROUP BY table_name, load_date
), absent AS (
    SELECT table_name, id, next_load AS load_date FROM seen JOIN loads USING (table_name, load_date)
    EXCEPT
    SELECT table_name, id, load_date FROM seen
)
SELECT
    table_name, load_date, raw_rows,
    count(*) FILTER (verdict = 'new') AS new_ids,
    count(*) FILTER (verdict = 'changed') AS changed_ids,
    count(*) FILTER (verdict = 'unchanged') AS unchanged_ids,
    count(*) FILTER (verdict IS NULL) AS absent_ids
FROM loads
JOIN (SELECT * FROM judged UNION ALL BY NAME SELECT * FROM absent) USING (table_name, load_date)
GROUP BY ALL
