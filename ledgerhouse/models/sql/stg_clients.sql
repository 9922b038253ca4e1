WITH birthdays AS (
    SELECT day, digits FROM century_days
    UNION ALL
    SELECT day, printf('%06d', digits::INT + 5000) FROM century_days
)
SELECT
    client_id,
    district_id,
    if(regexp_matches(birth_number, '(?s)^..(5[1-9]|[6-9][0-9])'), 'F', 'M') AS sex,
    day AS date_of_birth
FROM current_clients
LEFT JOIN birthdays ON digits = birth_number[:6]
