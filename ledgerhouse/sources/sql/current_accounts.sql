SELECT raw.*, century_days.day
FROM src_accounts AS raw
LEFT JOIN century_days
    ON digits = regexp_extract(raw.date, '^([0-9]{6})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$', 1)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY load_date DESC, line_no DESC) = 1
