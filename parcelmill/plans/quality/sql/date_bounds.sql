SELECT
    'parcel_scans' AS table_name, 'ereignis_datum' AS column_name,
    min(ereignis_datum)::TIMESTAMP AS earliest, max(ereignis_datum)::TIMESTAMP AS latest,
    count(*) FILTER (ereignis_datum IS NULL) AS null_rows
FROM parcel_scans
UNION ALL
SELECT 'announcements', 'load_dtm', min(load_dtm), max(load_dtm), count(*) FILTER (load_dtm IS NULL)
FROM announcements
UNION ALL
SELECT
    'contract_partners', 'gueltig_von', min(gueltig_von), max(gueltig_von),
    count(*) FILTER (gueltig_von IS NULL)
FROM contract_partners
