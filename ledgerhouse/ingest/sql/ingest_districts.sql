SELECT
    file_id, line_no, load_date,
    texts['district_id']::BIGINT AS district_id,
    texts['district_name'] AS district_name,
    texts['region'] AS region,
    texts['num_inhabitants']::BIGINT AS num_inhabitants,
    texts['num_municipalities_less_499']::BIGINT AS num_municipalities_less_499,
    texts['num_municipalities_500_1999']::BIGINT AS num_municipalities_500_1999,
    texts['num_municipalities_2000_9999']::BIGINT AS num_municipalities_2000_9999,
    texts['num_municipalities_gt_10000']::BIGINT AS num_municipalities_gt_10000,
    texts['num_cities']::BIGINT AS num_cities,
    texts['urban_ratio']::DOUBLE AS urban_ratio,
    texts['average_salary']::DOUBLE AS average_salary,
    texts['unemployment_rate_95']::DOUBLE AS unemployment_rate_95,
    texts['unemployment_rate_96']::DOUBLE AS unemployment_rate_96,
    texts['entrepreneurs_per_1000']::BIGINT AS entrepreneurs_per_1000,
    texts['num_crimes_95']::BIGINT AS num_crimes_95,
    texts['num_crimes_96']::BIGINT AS num_crimes_96
FROM loaded_records
WHERE source_name = 'district'
