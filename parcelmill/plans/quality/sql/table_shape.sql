SELECT
    count(*) AS row_count, 7 AS column_count,
    count(DISTINCT sendungs_code) AS parcels, count(DISTINCT auftraggeber_ekp) AS customers
FROM parcel_scans
