SELECT raw.*, day, amount::VARCHAR::DECIMAL(26, 2) AS cents
FROM src_transactions AS raw
JOIN (SELECT trans_id, min((load_date, line_no)) AS first_place FROM src_transactions GROUP BY ALL) USING (trans_id)
JOIN century_days ON digits = regexp_extract(date, '^([0-9]{6})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$', 1)
WHERE (load_date, line_no) = first_place
GROUP BY ALL
