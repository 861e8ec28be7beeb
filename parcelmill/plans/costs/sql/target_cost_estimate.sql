WITH classed AS (
    SELECT
        *,
        CASE WHEN fixed IS NOT NULL THEN units END AS costed_units,
        CASE
            WHEN litres <= 2 THEN 1 WHEN litres <= 5 THEN 2 WHEN litres <= 10 THEN 3
            WHEN litres <= 20 THEN 4 WHEN litres <= 40 THEN 5 WHEN litres <= 80 THEN 6
            WHEN litres > 80 THEN 7
        END AS size_class
    FROM ${account_facts}
    WHERE units > 0
), rated AS (
    SELECT
        *,
        size_class IS NOT NULL AND count(fixed) OVER peers >= 5 AS has_peers,
        CASE WHEN has_peers THEN sum(fixed) OVER peers / sum(costed_units) OVER peers
            ELSE sum(fixed) OVER () / sum(costed_units) OVER () END AS fixed_rate,
        CASE WHEN has_peers THEN sum(variable) OVER peers / sum(costed_units) OVER peers
            ELSE sum(variable) OVER () / sum(costed_units) OVER () END AS variable_rate
    FROM classed
    WINDOW peers AS (PARTITION BY size_class)
)
SELECT
    ekpnr,
    count(*) AS accounts,
    sum(units)::BIGINT AS units,
    sum(litres * units) / sum(units) FILTER (litres IS NOT NULL) AS litres_per_unit,
    sum(round_even(units * fixed_rate * 1e4, 0)) / 1e4 AS target_fixkosten,
    sum(round_even(units * variable_rate * 1e4, 0)) / 1e4 AS target_varkosten,
    coalesce(sum(units) FILTER (NOT has_peers), 0)::BIGINT AS product_rate_units,
    sum(round_even(costed_units * fixed_rate * 1e4, 0) + round_even(costed_units * variable_rate * 1e4, 0))
        / 1e4 AS costed_target,
    target_fixkosten + target_varkosten AS target_kosten,
    target_kosten / sum(units) AS target_cost_per_unit
FROM rated
GROUP BY ekpnr
