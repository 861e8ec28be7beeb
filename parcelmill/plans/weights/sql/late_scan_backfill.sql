WITH on_time AS (
    SELECT *, strftime(ereignis_datum, '%Y%m')::INT AS monat
    FROM parcel_scans
    WHERE gewicht > 0 AND ladedatum <= last_day(ereignis_datum)
    QUALIFY row_number() OVER (
        PARTITION BY sendungs_code, monat
        ORDER BY ereignis_datum DESC, gewicht DESC, auftraggeber_ekp DESC
    ) = 1
), parcels AS ${parcel_months}, sides AS (
    SELECT 'after' AS side, monat, customer, gewicht FROM parcels
    UNION ALL
    SELECT 'before', s.monat, coalesce(announced_ekp, auftraggeber_ekp), s.gewicht
    FROM on_time s JOIN parcels p
        ON s.monat = p.monat AND s.sendungs_code IS NOT DISTINCT FROM p.sendungs_code
)
SELECT
    monat,
    customer::VARCHAR AS ekpnr,
    count(*) FILTER (side = 'before') AS parcels_before,
    coalesce(sum(gewicht) FILTER (side = 'before'), 0)::DOUBLE AS gewicht_before,
    count(*) FILTER (side = 'after') AS parcels_after,
    coalesce(sum(gewicht) FILTER (side = 'after'), 0)::DOUBLE AS gewicht_after
FROM sides
WHERE monat BETWEEN 202306 AND 202404 AND customer BETWEEN 5000000000 AND 7000000000
GROUP BY monat, customer
HAVING parcels_before <> parcels_after OR gewicht_before <> gewicht_after
