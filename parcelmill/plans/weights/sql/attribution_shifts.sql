SELECT
    scanned_ekp, announced_ekp, count(*) AS parcels, sum(gewicht)::DOUBLE AS gewicht_sum,
    CASE coalesce(scanned_ekp BETWEEN 5000000000 AND 7000000000, false)::INT * 2
        + (announced_ekp BETWEEN 5000000000 AND 7000000000)::INT
        WHEN 0 THEN 'outside' WHEN 1 THEN 'enters' WHEN 2 THEN 'leaves' ELSE 'moves'
    END AS effect
FROM ${parcel_months}
WHERE monat BETWEEN 202306 AND 202406
    AND announced_ekp IS NOT NULL AND announced_ekp IS DISTINCT FROM scanned_ekp
GROUP BY scanned_ekp, announced_ekp
