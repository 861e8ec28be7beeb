SELECT
    strftime(ereignis_datum, '%Y%m')::INT AS monat, verf,
    count(*) AS scans, sum(gewicht)::DOUBLE AS gewicht_sum,
    count(*) FILTER (ladedatum > last_day(ereignis_datum)) AS late_scans
FROM parcel_scans
WHERE ereignis_datum IS NOT NULL
GROUP BY 1, 2
