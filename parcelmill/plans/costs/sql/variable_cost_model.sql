WITH sums AS (
    SELECT abr AS abrnr, monat, prozessstufe_id, sum(pmenge) AS quantity, sum(var_kosten) AS cost
    FROM process_costs
    WHERE produkt_id = 1 AND monat BETWEEN 202305 AND 202404
        AND prozessstufe_id IS NOT NULL AND pmenge IS NOT NULL AND var_kosten IS NOT NULL
    GROUP BY 1, 2, 3
), points AS (
    SELECT prozessstufe_id, quantity::DOUBLE AS w, raummass AS x, cost::DOUBLE / w AS y
    FROM sums JOIN ${cost_driver_report} sizes USING (abrnr, monat)
    WHERE quantity > 0 AND raummass IS NOT NULL
), means AS (
    SELECT prozessstufe_id, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my
    FROM points
    GROUP BY 1
    HAVING count(DISTINCT x) >= 3
), fits AS (
    SELECT
        prozessstufe_id,
        sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) * (x - mx)) AS slope,
        my - slope * mx AS intercept
    FROM points JOIN means USING (prozessstufe_id)
    GROUP BY prozessstufe_id, mx, my
)
SELECT
    prozessstufe_id, count(*) AS observations, intercept AS cost_per_unit, slope AS cost_per_litre,
    sqrt(sum(w * pow(y - intercept - slope * x, 2)) / sum(w)) AS rmse
FROM points LEFT JOIN fits USING (prozessstufe_id)
GROUP BY prozessstufe_id, intercept, slope
