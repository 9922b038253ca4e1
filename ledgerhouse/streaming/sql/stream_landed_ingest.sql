SELECT DISTINCT ON (trans_id) * EXCLUDE (file_id, line_no, load_date), load_date
FROM ingest_transactions
ORDER BY trans_id, load_date DESC, line_no DESC
