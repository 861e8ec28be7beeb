WITH customers AS (
    SELECT left(abr, 10) AS ekpnr, sum(cost) AS cost
    FROM ${regular_bookings}
    GROUP BY 1
    HAVING sum(cost) > 0
)
SELECT
    ekpnr, cost::DOUBLE AS kosten, row_number() OVER dearest AS rank_no,
    (sum(cost) OVER dearest)::DOUBLE / (sum(cost) OVER ())::DOUBLE AS running_share
FROM customers
WINDOW dearest AS (ORDER BY cost DESC, ekpnr)
