WITH RECURSIVE held AS (
    SELECT left(abrnr, 10) AS customer, rv_ekp FROM account_contracts WHERE abrnr IS NOT NULL
), parents AS (
    SELECT customer, min(rv_ekp) AS parent FROM held WHERE rv_ekp <> customer GROUP BY customer
), walks (ekpnr, here, behind) AS (
    SELECT customer, customer, []::VARCHAR[]
    FROM (SELECT customer FROM held UNION SELECT rv_ekp FROM held WHERE rv_ekp IS NOT NULL)
    UNION ALL
    SELECT ekpnr, parent, list_append(behind, here)
    FROM walks JOIN parents ON customer = here
    WHERE NOT list_contains(behind, here)
), ends AS (
    SELECT *, list_contains(behind, here) AS reaches_cycle
    FROM walks
    QUALIFY len(behind) = max(len(behind)) OVER (PARTITION BY ekpnr)
)
SELECT
    ekpnr,
    CASE WHEN reaches_cycle THEN list_min(behind[list_position(behind, here):]) ELSE here END
        AS top_holder,
    CASE WHEN NOT reaches_cycle THEN len(behind)::INT END AS hops,
    reaches_cycle
FROM ends
