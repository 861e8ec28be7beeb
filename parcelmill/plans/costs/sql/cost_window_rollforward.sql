WITH bookings AS (
    SELECT *, coalesce(fix_kosten, 0)::DECIMAL(28, 4) + coalesce(var_kosten, 0) AS cost
    FROM process_costs
    WHERE produkt_id = 1 AND monat BETWEEN 202304 AND 202404 AND abr IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM account_lists WHERE liste = 'promo' AND abrnr = abr)
), windows AS (
    SELECT
        abr, prozessebene_id,
        sum(cost) FILTER (monat <= 202403) AS earlier,
        sum(cost) FILTER (monat >= 202305) AS later
    FROM bookings
    GROUP BY 1, 2
)
SELECT
    abr AS abrnr, prozessebene_id, earlier::DOUBLE AS cost_previous, later::DOUBLE AS cost_current,
    CASE
        WHEN earlier IS NULL THEN 'added'
        WHEN later IS NULL THEN 'removed'
        WHEN earlier = later THEN 'same'
        ELSE 'changed'
    END AS status
FROM windows
