-- The unquoted fields of every header (without line_no) and record; null where the quoting is broken.
SELECT *, if(
    regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);)+'),
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ';', '("([^"]|"")*"|[^";]*);', 1)
    ],
    NULL
) AS fields
FROM (
    SELECT file_id, NULL::BIGINT AS line_no, header_line AS line_text FROM landed_files
    UNION ALL
    SELECT file_id, line_no, line_text FROM landed_lines WHERE line_text <> ''
)
