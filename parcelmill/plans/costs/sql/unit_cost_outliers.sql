WITH pairs AS (
    SELECT abr AS abrnr, prozessstufe_id, sum(pmenge)::DOUBLE AS menge, sum(cost)::DOUBLE AS kosten
    FROM ${regular_bookings}
    WHERE prozessstufe_id IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(pmenge) > 0
)
SELECT
    *,
    kosten / menge AS unit_cost,
    median(kosten / menge) OVER (PARTITION BY prozessstufe_id) AS stage_median
FROM pairs
QUALIFY stage_median > 0 AND unit_cost > 3 * stage_median
