WITH RECURSIVE shares AS (
    SELECT source, target, amount / sum(amount) OVER (PARTITION BY source) AS share FROM transfer_edges
), nodes AS (
    SELECT node, count(*) OVER () AS n, node NOT IN (SELECT source FROM shares) AS dead_end
    FROM (SELECT source AS node FROM shares UNION SELECT target FROM shares)
), scores (step, node, dead_end, score) AS (
    SELECT 0, node, dead_end, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, dead_end, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM nodes
    JOIN (SELECT step, sum(if(dead_end, score, 0)) AS stranded FROM scores GROUP BY step) ON step < 20
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN shares ON source = node GROUP BY target)
        ON target = node
)
SELECT if(node[1] = '', 'account', 'partner') AS kind, node[1] AS bank, node[2] AS number, score
FROM scores
WHERE step = 20
