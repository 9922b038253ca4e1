SELECT
    client_id,
    CASE
        WHEN valid_to IS NOT NULL THEN 'closed'
        WHEN count(*) OVER (PARTITION BY client_id) = 2 THEN 'opened'
        ELSE 'inserted'
    END AS change,
    district_id, district_name, valid_from, valid_to
FROM dim_client_district_historical
WHERE (SELECT max(load_date) FROM src_clients) IN (valid_from, valid_to)
