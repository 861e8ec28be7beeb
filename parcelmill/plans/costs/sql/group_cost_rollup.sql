WITH bookings AS (
    SELECT
        abr, cost, left(abr, 10) AS ekpnr,
        (SELECT min(konzern_code) FROM customer_groups WHERE ag_ekp = left(abr, 10)) AS konzern_code
    FROM ${regular_bookings}
), tiers AS (
    SELECT
        CASE grouping(konzern_code, ekpnr)
            WHEN 0 THEN 'customer' WHEN 1 THEN 'group' ELSE 'total'
        END AS tier,
        konzern_code, ekpnr, count(DISTINCT abr) AS accounts, sum(cost) AS cost
    FROM bookings
    GROUP BY ROLLUP (konzern_code, ekpnr)
    HAVING count(*) > 0
)
SELECT
    tier, konzern_code, ekpnr, accounts, cost::DOUBLE AS kosten,
    cost::DOUBLE / nullif(CASE tier
        WHEN 'customer' THEN sum(cost) OVER (PARTITION BY tier, konzern_code)
        WHEN 'group' THEN sum(cost) OVER (PARTITION BY tier)
    END, 0)::DOUBLE AS parent_share
FROM tiers
