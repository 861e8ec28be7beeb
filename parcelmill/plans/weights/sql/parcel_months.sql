-- The scan and announcement that count for each parcel in each month, over all months.
WITH scans AS (
    SELECT *, date_trunc('month', ereignis_datum)::DATE AS first_day
    FROM parcel_scans
    WHERE gewicht > 0 AND ereignis_datum IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sendungs_code, first_day
        ORDER BY ereignis_datum DESC, gewicht DESC, auftraggeber_ekp DESC, verf DESC, teiln DESC
    ) = 1
)
SELECT
    sendungs_code, strftime(first_day, '%Y%m')::INT AS monat, ereignis_datum, gewicht, verf, teiln,
    auftraggeber_ekp AS scanned_ekp, load_dtm AS announced_at, ekp_no AS announced_ekp,
    coalesce(ekp_no, auftraggeber_ekp) AS customer
FROM scans LEFT JOIN announcements
    ON shipment_code = sendungs_code
    AND load_dtm::DATE >= first_day - 30 AND load_dtm::DATE <= last_day(first_day)
QUALIFY row_number() OVER (
    PARTITION BY sendungs_code, first_day ORDER BY load_dtm DESC, ekp_no DESC
) = 1
