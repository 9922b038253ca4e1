SELECT posting.*, client.district_id, holder.client_id AS primary_client_id
FROM stg_transactions AS posting
LEFT JOIN current_dispositions AS holder ON holder.account_id = posting.account_id AND holder.type = 'OWNER'
LEFT JOIN current_clients AS client ON client.client_id = holder.client_id
