SELECT
    abr AS abrnr,
    produkt,
    avg(absatz) FILTER (monat = 202305) AS absatz_202305,
    avg(absatz) FILTER (monat = 202306) AS absatz_202306,
    avg(absatz) FILTER (monat = 202307) AS absatz_202307,
    avg(absatz) FILTER (monat = 202308) AS absatz_202308,
    avg(absatz) FILTER (monat = 202309) AS absatz_202309,
    avg(absatz) FILTER (monat = 202310) AS absatz_202310,
    avg(absatz) FILTER (monat = 202311) AS absatz_202311,
    avg(absatz) FILTER (monat = 202312) AS absatz_202312,
    avg(absatz) FILTER (monat = 202401) AS absatz_202401,
    avg(absatz) FILTER (monat = 202402) AS absatz_202402,
    avg(absatz) FILTER (monat = 202403) AS absatz_202403,
    avg(absatz) FILTER (monat = 202404) AS absatz_202404,
    avg(volumen) FILTER (monat = 202305) AS volumen_202305,
    avg(volumen) FILTER (monat = 202306) AS volumen_202306,
    avg(volumen) FILTER (monat = 202307) AS volumen_202307,
    avg(volumen) FILTER (monat = 202308) AS volumen_202308,
    avg(volumen) FILTER (monat = 202309) AS volumen_202309,
    avg(volumen) FILTER (monat = 202310) AS volumen_202310,
    avg(volumen) FILTER (monat = 202311) AS volumen_202311,
    avg(volumen) FILTER (monat = 202312) AS volumen_202312,
    avg(volumen) FILTER (monat = 202401) AS volumen_202401,
    avg(volumen) FILTER (monat = 202402) AS volumen_202402,
    avg(volumen) FILTER (monat = 202403) AS volumen_202403,
    avg(volumen) FILTER (monat = 202404) AS volumen_202404
FROM cost_drivers
WHERE monat BETWEEN 202305 AND 202404 AND monat % 100 BETWEEN 1 AND 12
    AND abr IS NOT NULL AND (absatz IS NOT NULL OR volumen IS NOT NULL)
GROUP BY abr, produkt
