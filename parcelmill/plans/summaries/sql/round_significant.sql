WITH customers AS (
    SELECT
        ekpnr,
        sum(num_sendung)::BIGINT AS shipments,
        pow(10, greatest(len(shipments::VARCHAR) - 2, 0)) AS step
    FROM ${volume_rows}
    WHERE ekpnr IS NOT NULL AND jahr_monat BETWEEN 202305 AND 202404
    GROUP BY ekpnr
)
SELECT ekpnr, shipments, (round_even(shipments / step, 0) * step)::BIGINT AS shipments_rounded
FROM customers
