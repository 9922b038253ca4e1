SELECT
    file_id, line_no, load_date,
    texts['trans_id']::BIGINT AS trans_id,
    texts['account_id'] AS account_id,
    texts['date'] AS date,
    texts['type'] AS type,
    texts['operation'] AS operation,
    texts['amount']::DOUBLE AS amount,
    texts['balance']::DOUBLE AS balance,
    texts['k_symbol'] AS k_symbol,
    texts['bank'] AS bank,
    texts['account'] AS account
FROM loaded_records
WHERE source_name = 'trans'
