WITH notices AS (
    SELECT *
    FROM announcements
    WHERE shipment_code IS NOT NULL AND load_dtm < TIMESTAMP '2024-05-01'
    QUALIFY row_number() OVER (PARTITION BY shipment_code ORDER BY load_dtm DESC, ekp_no DESC) = 1
), first_scans AS (
    SELECT sendungs_code AS shipment_code, min(ereignis_datum) AS first_scan
    FROM parcel_scans
    GROUP BY 1
)
SELECT *
FROM notices LEFT JOIN first_scans USING (shipment_code)
WHERE first_scan IS NULL OR first_scan > load_dtm::DATE + 30
