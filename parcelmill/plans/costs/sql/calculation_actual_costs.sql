WITH costs AS (
    SELECT abr, sum(coalesce(fix_kosten, 0)) AS fixed, sum(coalesce(var_kosten, 0)) AS variable
    FROM ${regular_bookings}
    GROUP BY abr
), accounts AS (
    SELECT DISTINCT ekpnr, kalknr, abrnr AS abr FROM ${account_mapping} WHERE kalknr IS NOT NULL
)
SELECT
    ekpnr, kalknr, count(*) AS accounts,
    sum(fixed)::DOUBLE AS fixkosten,
    sum(variable)::DOUBLE AS varkosten,
    coalesce(sum(units.menge), 0)::BIGINT AS menge,
    CASE WHEN sum(units.menge) > 0
        THEN sum(fixed + variable)::DOUBLE / sum(units.menge)
    END AS cost_per_unit
FROM accounts JOIN costs USING (abr) LEFT JOIN ${account_units} units USING (abr)
GROUP BY ekpnr, kalknr
