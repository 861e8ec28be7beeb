WITH periods AS (
    SELECT abr, monat // 100 AS jahr, sum(units) AS units, sum(revenue)::DOUBLE AS revenue,
        sum(cost)::DOUBLE AS cost, sum(revenue - cost) AS margin,
        sum(units) > 0 AND NOT bool_and(billed) AS complete
    FROM ${regular_ledger}
    WHERE produkt_id = 1 AND (monat BETWEEN 202301 AND 202304 OR monat BETWEEN 202401 AND 202404)
    GROUP BY 1, 2
)
SELECT
    left(abr, 10) AS ekpnr,
    coalesce(sum(a.margin), 0)::DOUBLE AS margin_previous,
    coalesce(sum(b.margin), 0)::DOUBLE AS margin_current,
    sum(if(a.complete AND b.complete, (b.units - a.units) * (a.margin::DOUBLE / a.units), 0))
        AS volume_effect,
    sum(if(a.complete AND b.complete, b.units * (b.revenue / b.units - a.revenue / a.units), 0))
        AS price_effect,
    sum(if(a.complete AND b.complete, b.units * (a.cost / a.units - b.cost / b.units), 0))
        AS cost_effect,
    sum(if(a.complete AND b.complete, 0, coalesce(b.margin, 0) - coalesce(a.margin, 0)))::DOUBLE
        AS other_effect
FROM (FROM periods WHERE jahr = 2023) a FULL JOIN (FROM periods WHERE jahr = 2024) b USING (abr)
GROUP BY 1
