WITH first_scans AS (
    SELECT *
    FROM parcel_scans
    WHERE sendungs_code IS NOT NULL AND ereignis_datum IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sendungs_code ORDER BY ereignis_datum, auftraggeber_ekp DESC
    ) = 1
), leads AS (
    SELECT
        auftraggeber_ekp AS customer,
        ereignis_datum
            - (SELECT min(load_dtm)::DATE FROM announcements WHERE shipment_code = sendungs_code)
            AS days
    FROM first_scans
)
SELECT
    customer,
    count(*) AS parcels,
    count(*) FILTER (days >= 0) AS on_time,
    count(*) FILTER (days < 0) AS late,
    count(*) FILTER (days IS NULL) AS unannounced,
    median(days::DOUBLE) AS median_lead_days
FROM leads
GROUP BY customer
