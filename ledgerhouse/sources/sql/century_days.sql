SELECT range::DATE AS day, strftime(range, '%y%m%d') AS digits
FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2000-01-01', INTERVAL 1 DAY)
