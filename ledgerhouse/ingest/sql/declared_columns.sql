WITH described AS (
    SELECT 'account' AS source_name, row_number() OVER () AS place, * FROM (DESCRIBE src_accounts)
    UNION ALL SELECT 'card', row_number() OVER (), * FROM (DESCRIBE src_cards)
    UNION ALL SELECT 'client', row_number() OVER (), * FROM (DESCRIBE src_clients)
    UNION ALL SELECT 'disp', row_number() OVER (), * FROM (DESCRIBE src_disposition)
    UNION ALL SELECT 'district', row_number() OVER (), * FROM (DESCRIBE src_demographic_district)
    UNION ALL SELECT 'loan', row_number() OVER (), * FROM (DESCRIBE src_loans)
    UNION ALL SELECT 'order', row_number() OVER (), * FROM (DESCRIBE src_permanent_orders)
    UNION ALL SELECT 'trans', row_number() OVER (), * FROM (DESCRIBE src_transactions)
)
SELECT source_name, place, column_name, column_type, if(source_name = 'district', 'A' || place, column_name) AS header
FROM described
WHERE column_name NOT IN ('load_date', 'line_no')
