WITH seen AS (
    SELECT DISTINCT ON (client_id, load_date) * FROM src_clients ORDER BY client_id, load_date, line_no DESC
), moves AS (
    SELECT client_id, district_id, load_date AS valid_from
    FROM seen
    WINDOW runs AS (PARTITION BY client_id ORDER BY load_date)
    QUALIFY row_number() OVER runs = 1 OR district_id IS DISTINCT FROM lag(district_id) OVER runs
)
SELECT
    client_id,
    district_id,
    (
        SELECT last(district_name ORDER BY load_date, line_no)
        FROM src_demographic_district
        WHERE district_id = moves.district_id AND load_date <= valid_from
    ) AS district_name,
    md5(client_id || '|' || valid_from) AS version_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS valid_to
FROM moves
