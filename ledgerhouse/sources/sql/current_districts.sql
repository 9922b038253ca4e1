SELECT *
FROM src_demographic_district
QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY load_date DESC, line_no DESC) = 1
