WITH actuals AS (
    SELECT
        ekpnr,
        count(*) AS accounts,
        count(fixed) AS costed_accounts,
        coalesce(sum(shipments), 0)::BIGINT AS shipments,
        sum(units)::BIGINT AS units,
        sum(litres * units) / nullif(sum(units) FILTER (litres IS NOT NULL), 0) AS litres_per_unit,
        sum(rz)::DOUBLE AS rz,
        sum(fixed)::DOUBLE AS fixkosten,
        sum(variable)::DOUBLE AS varkosten,
        sum(fixed + variable)::DOUBLE AS kosten,
        coalesce(sum(units) FILTER (fixed IS NULL), 0)::BIGINT AS uncosted_units,
        coalesce(sum(fixed + variable) FILTER (units = 0), 0)::DOUBLE AS kosten_without_units,
        (sum(fixed + variable) FILTER (units > 0))::DOUBLE AS compared_kosten,
        sum(units) FILTER (fixed IS NOT NULL) AS compared_units
    FROM ${account_facts}
    GROUP BY ekpnr
), contracts AS (
    SELECT left(abrnr, 10) AS ekpnr, min(rv_ekp) AS rv_ekp, count(DISTINCT kalknr) AS calculations
    FROM account_contracts
    WHERE substr(abrnr, 11, 2) = '01'
    GROUP BY 1
)
SELECT
    actuals.* EXCLUDE (compared_kosten, compared_units),
    compared_kosten / nullif(compared_units, 0) AS cost_per_unit,
    target_kosten,
    target_cost_per_unit,
    product_rate_units,
    costed_target,
    compared_kosten - costed_target AS cost_over_target,
    rv_ekp,
    coalesce(calculations, 0) AS calculations
FROM actuals
LEFT JOIN ${target_cost_estimate} targets USING (ekpnr)
LEFT JOIN contracts USING (ekpnr)
