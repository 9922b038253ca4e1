SELECT
    district_id,
    unnest([1995, 1996]) AS year,
    unnest([unemployment_rate_95, unemployment_rate_96]) AS unemployment_rate,
    unnest([num_crimes_95, num_crimes_96]) AS number_of_committed_crimes
FROM current_districts
