WITH days AS (
    SELECT
        sendungs_code,
        max(gewicht) AS earlier,
        lead(max(gewicht)) OVER (PARTITION BY sendungs_code ORDER BY ereignis_datum) AS later
    FROM parcel_scans
    WHERE gewicht > 0 AND sendungs_code IS NOT NULL AND ereignis_datum IS NOT NULL
    GROUP BY sendungs_code, ereignis_datum
)
SELECT
    len(list_filter([0, 1, 2, 5, 10, 20], lambda edge: earlier > edge))::INT AS class_before,
    len(list_filter([0, 1, 2, 5, 10, 20], lambda edge: later > edge))::INT AS class_after,
    count(*) AS pairs,
    count(DISTINCT sendungs_code) AS parcels,
    sum(later - earlier)::DOUBLE AS gewicht_change
FROM days
WHERE later IS NOT NULL
GROUP BY 1, 2
