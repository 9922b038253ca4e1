WITH RECURSIVE debts AS (
    SELECT account_id, day FROM current_loans WHERE status IN ('B', 'D') AND account_id IS NOT NULL AND day IS NOT NULL
), reached (node, day) AS (
    SELECT ['', account_id], day FROM debts
    UNION
    SELECT target, min(edge.day)
    FROM reached
    JOIN transfer_edges AS edge ON source = node AND edge.day >= reached.day
    GROUP BY target
)
SELECT node[2] AS account_id, min(day) AS reached_date, node[2] IN (SELECT account_id FROM debts) AS is_debtor
FROM reached
WHERE node[1] = ''
GROUP BY node
