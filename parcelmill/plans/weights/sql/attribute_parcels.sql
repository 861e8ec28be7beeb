SELECT * EXCLUDE (verf, teiln) REPLACE (gewicht::DOUBLE AS gewicht)
FROM ${parcel_months}
WHERE monat BETWEEN 202306 AND 202406
