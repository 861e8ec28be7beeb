WITH costs AS (
    SELECT
        abr,
        sum(cost)::DOUBLE AS kosten,
        coalesce(sum(pmenge) FILTER (prozessstufe_id = 6), 0)::DOUBLE AS rz
    FROM ${regular_bookings}
    GROUP BY abr
)
SELECT
    abr AS abrnr, kosten, rz, coalesce(units.menge, 0) AS menge, raummass,
    CASE WHEN units.menge > 0 THEN kosten / units.menge END AS cost_per_unit,
    CASE WHEN units.menge > 0 THEN rz / units.menge END AS delivery_ratio,
    CASE WHEN raummass > 0 THEN cost_per_unit / raummass END AS cost_per_litre
FROM costs LEFT JOIN ${account_units} units USING (abr)
