WITH scans AS (
    SELECT
        sendungs_code,
        printf('%010d', auftraggeber_ekp) || verf || teiln AS account,
        strftime(ereignis_datum, '%Y%m%d')::INT AS day
    FROM parcel_scans
    WHERE gewicht > 0 AND auftraggeber_ekp > 0
        AND sendungs_code IS NOT NULL AND day IS NOT NULL AND account IS NOT NULL
)
SELECT
    rv_nr AS rahmenvertrag, day // 100 AS monat,
    count(DISTINCT sendungs_code) AS parcels, count(DISTINCT account) AS accounts
FROM scans LEFT JOIN (SELECT * FROM framework_contracts WHERE rv_nr IS NOT NULL) contracts
    ON ab_nr = account AND rv_begin <= day AND day <= rv_ende
GROUP BY 1, 2
