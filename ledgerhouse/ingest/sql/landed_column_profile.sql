WITH usable AS (
    SELECT * FROM file_headers WHERE names IS NOT NULL
), listed AS (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position FROM usable
), expected AS (
    SELECT file_id, header AS column_name, place FROM usable JOIN declared_columns USING (source_name)
), sound AS (
    SELECT * FROM usable JOIN split_texts USING (file_id) WHERE line_no IS NOT NULL AND len(fields) = len(names)
)
SELECT
    file_id, column_name,
    if(place IS NULL, 'undeclared', 'present') AS status,
    position,
    count(line_no) - count(fields[position]) AS empty_values,
    count(DISTINCT fields[position]) AS distinct_values,
    coalesce(max(length(fields[position])), 0)::INT AS max_length
FROM listed
LEFT JOIN expected USING (file_id, column_name)
LEFT JOIN sound USING (file_id)
WHERE column_name IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT file_id, column_name, 'missing', NULL, NULL, NULL, NULL
FROM expected
ANTI JOIN listed USING (file_id, column_name)
