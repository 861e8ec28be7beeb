SELECT
    (row_number() OVER (
        ORDER BY gewicht DESC, ereignis_datum DESC, sendungs_code, auftraggeber_ekp
    ))::INT AS row_no,
    sendungs_code, ereignis_datum, gewicht::DOUBLE AS gewicht, auftraggeber_ekp
FROM parcel_scans
QUALIFY row_no <= 5
