SELECT
    client_id, date_of_birth, sex, district_id,
    (SELECT district_name FROM current_districts WHERE district_id = client.district_id) AS district_name
FROM stg_clients AS client
