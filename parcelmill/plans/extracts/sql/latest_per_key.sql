SELECT *
FROM parcel_scans
QUALIFY row_number() OVER (
    PARTITION BY sendungs_code
    ORDER BY
        ereignis_datum DESC, gewicht DESC, auftraggeber_ekp DESC, verf DESC, teiln DESC,
        ladedatum DESC
) = 1
