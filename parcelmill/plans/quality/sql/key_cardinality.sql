SELECT
    scope,
    count(present) AS row_count,
    count(DISTINCT ekpnr) AS customers,
    count(DISTINCT (ekpnr, verfa)) FILTER (ekpnr || verfa IS NOT NULL) AS customer_products,
    count(DISTINCT (ekpnr, verfa, teiln)) FILTER (abrnr IS NOT NULL) AS accounts
FROM (VALUES ('all'), ('01'), ('62')) scopes(scope)
LEFT JOIN (SELECT *, 1 AS present FROM ${volume_rows}) volumes ON scope IN ('all', verfa)
GROUP BY scope
