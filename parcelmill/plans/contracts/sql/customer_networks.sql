-- Customers are marked c, and the group and contract codes that link them g and r.
WITH RECURSIVE ties (a, b) AS (
    SELECT 'c' || nullif(left(abrnr, 10), ''), 'c' || nullif(rv_ekp, '') FROM account_contracts
    UNION
    SELECT 'c' || nullif(ag_ekp, ''), 'g' || nullif(konzern_code, '') FROM customer_groups
    UNION
    SELECT 'c' || nullif(ekpnr, ''), 'r' || nullif(rahmenvertrag, '') FROM ${active_contracts}
), both_ways AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached (origin, node) AS (
    SELECT a, a FROM both_ways WHERE a LIKE 'c%' GROUP BY a HAVING coalesce(min(b) >= a, true)
    UNION
    SELECT origin, b FROM reached JOIN both_ways ON a = node WHERE b > origin
)
SELECT
    substr(node, 2) AS ekpnr,
    substr(min(origin), 2) AS network,
    count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached
WHERE node LIKE 'c%'
GROUP BY node
