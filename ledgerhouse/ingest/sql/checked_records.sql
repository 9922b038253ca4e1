WITH cells AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS sound, fields[list_position(names, header)] AS text
    FROM file_headers
    JOIN split_texts USING (file_id)
    JOIN declared_columns USING (source_name)
    WHERE line_no IS NOT NULL
), judged AS (
    SELECT *, CASE
        WHEN NOT sound THEN 'shape'
        WHEN text IS NULL THEN if(place = 1, 'missing_id', NULL)
        WHEN column_type = 'BIGINT' AND (NOT regexp_full_match(text, '[0-9]+') OR try_cast(text AS BIGINT) IS NULL)
            THEN 'bad_number'
        WHEN column_type = 'DOUBLE' AND NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
    END AS fault
    FROM cells
), records AS (
    SELECT
        file_id, line_no, source_name, load_date, line_text,
        map(list(column_name), list(text)) AS texts,
        arg_min(fault, place) AS reason,
        arg_min(column_name, place) FILTER (fault <> 'shape') AS bad_column
    FROM judged
    GROUP BY ALL
)
SELECT *, 20 * count(reason) OVER file <= count(*) OVER file AS file_accepted
FROM records
WINDOW file AS (PARTITION BY file_id)
