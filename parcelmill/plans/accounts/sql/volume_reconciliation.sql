WITH costed AS (
    SELECT
        abr AS abrnr,
        monat,
        sum(coalesce(absatz, 0))::BIGINT AS driver_units,
        sum(absatz * volumen)::DOUBLE
            / nullif(sum(absatz) FILTER (volumen IS NOT NULL), 0) AS driver_volume
    FROM cost_drivers
    WHERE abr IS NOT NULL AND monat BETWEEN 202305 AND 202404 AND monat % 100 BETWEEN 1 AND 12
    GROUP BY 1, 2
), shipped AS (
    SELECT
        abrnr,
        jahr_monat AS monat,
        sum(coalesce(num_sendung, 0))::BIGINT AS shipments,
        sum(num_sendung * vol_ber)::DOUBLE
            / nullif(sum(num_sendung) FILTER (vol_ber IS NOT NULL), 0) AS shipment_volume
    FROM ${volume_rows}
    WHERE abrnr IS NOT NULL AND verfa IN ('01', '62') AND jahr_monat BETWEEN 202305 AND 202404
    GROUP BY 1, 2
)
SELECT
    abrnr, monat, driver_units, shipments, driver_volume, shipment_volume,
    CASE
        WHEN shipments IS NULL THEN 'drivers_only'
        WHEN driver_units IS NULL THEN 'shipments_only'
        WHEN driver_units = shipments THEN 'equal'
        ELSE 'different'
    END AS status
FROM costed FULL JOIN shipped USING (abrnr, monat)
