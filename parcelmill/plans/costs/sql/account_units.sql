-- Each account's parcels of the year and their mean litres.
SELECT
    abr,
    coalesce(sum(absatz), 0)::BIGINT AS menge,
    CASE WHEN sum(absatz) FILTER (volumen IS NOT NULL) > 0
        THEN sum(absatz * volumen)::DOUBLE / sum(absatz) FILTER (volumen IS NOT NULL)
    END AS raummass
FROM cost_drivers
WHERE produkt = 'paket' AND monat BETWEEN 202305 AND 202404
GROUP BY abr
