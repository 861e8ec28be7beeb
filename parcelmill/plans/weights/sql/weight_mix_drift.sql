WITH classes AS (
    SELECT
        customer,
        len(list_filter([0, 1, 2, 5, 10, 20], lambda edge: gewicht > edge))::INT AS class,
        count(*) FILTER (monat <= 202401) AS earlier,
        count(*) FILTER (monat >= 202402) AS recent,
        sum(gewicht) FILTER (monat <= 202401) AS kg_earlier,
        sum(gewicht) FILTER (monat >= 202402) AS kg_recent
    FROM ${parcel_months}
    WHERE monat BETWEEN 202306 AND 202404 AND customer BETWEEN 5000000000 AND 7000000000
    GROUP BY 1, 2
), gaps AS (
    SELECT *, abs(earlier / sum(earlier) OVER own - recent / sum(recent) OVER own) AS gap
    FROM classes
    WINDOW own AS (PARTITION BY customer)
)
SELECT
    customer::VARCHAR AS ekpnr,
    sum(earlier)::BIGINT AS parcels_earlier,
    sum(recent)::BIGINT AS parcels_recent,
    sum(kg_earlier)::DOUBLE / parcels_earlier AS gewicht_avg_earlier,
    sum(kg_recent)::DOUBLE / parcels_recent AS gewicht_avg_recent,
    sum(gap) / 2 AS drift
FROM gaps
GROUP BY customer
HAVING parcels_earlier > 0 AND parcels_recent > 0
