SELECT
    ekpnr,
    verfa,
    coalesce(sum(num_sendung) FILTER (jahr_monat <= 202304), 0)::BIGINT AS shipments_previous,
    coalesce(sum(num_sendung) FILTER (jahr_monat >= 202305), 0)::BIGINT AS shipments_current,
    (shipments_current - shipments_previous) / nullif(shipments_previous, 0) AS growth,
    CASE
        WHEN shipments_previous = 0 THEN 'new'
        WHEN shipments_current = 0 THEN 'lost'
        WHEN growth > 0 THEN 'up'
        WHEN growth < 0 THEN 'down'
        ELSE 'flat'
    END AS status
FROM ${volume_rows}
WHERE jahr_monat BETWEEN 202205 AND 202404
    AND num_sendung > 0 AND ekpnr IS NOT NULL AND verfa IN ('01', '62')
GROUP BY ekpnr, verfa
