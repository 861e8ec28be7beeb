WITH customers AS (
    SELECT ekpnr, sum(num_sendung)::BIGINT AS shipments
    FROM ${volume_rows}
    WHERE jahr_monat BETWEEN 202305 AND 202404
    GROUP BY ekpnr
    HAVING shipments > 0
), teams AS (
    SELECT DISTINCT ag_ekp, kam_team FROM customer_groups WHERE kam_team IS NOT NULL
)
SELECT
    kam_team,
    (row_number() OVER (PARTITION BY kam_team ORDER BY shipments DESC, ekpnr))::INT AS rank_no,
    ekpnr,
    shipments,
    shipments / sum(shipments) OVER (PARTITION BY kam_team) AS team_share
FROM customers JOIN teams ON ag_ekp = ekpnr
QUALIFY rank_no <= 10
