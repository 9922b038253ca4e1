SELECT DISTINCT ON (trans_id)
    trans_id, day AS transaction_date, holder.client_id AS primary_client_id,
    home.district_id AS district_then, holder.district_id AS district_now
FROM dated_postings
LEFT JOIN account_owners AS holder USING (account_id)
LEFT JOIN src_clients AS home ON home.client_id = holder.client_id AND home.load_date <= day
ORDER BY trans_id, home.load_date DESC, home.line_no DESC
