SELECT DISTINCT ON (account_id) account_id, client_id, district_id, sex, date_of_birth
FROM current_dispositions
LEFT JOIN stg_clients USING (client_id)
WHERE type = 'OWNER'
ORDER BY account_id, disp_id
