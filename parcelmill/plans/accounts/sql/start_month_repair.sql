WITH listed AS (
    SELECT abrnr, min(kunden_seit) AS recorded FROM account_lists WHERE liste = 'since' GROUP BY 1
), counted AS (
    SELECT abrnr, min(jahr_monat) AS first_volume
    FROM ${volume_rows}
    WHERE num_sendung > 0
    GROUP BY 1
), scanned AS (
    SELECT
        printf('%010d', auftraggeber_ekp) || verf || teiln AS abrnr,
        strftime(min(ereignis_datum), '%Y%m')::INT AS first_scan
    FROM parcel_scans
    WHERE auftraggeber_ekp > 0
    GROUP BY 1
)
SELECT
    *,
    least(recorded, first_volume, first_scan) AS kunden_seit,
    recorded IS NULL OR recorded > kunden_seit AS corrected
FROM listed FULL JOIN counted USING (abrnr) FULL JOIN scanned USING (abrnr)
WHERE abrnr IS NOT NULL AND kunden_seit IS NOT NULL
