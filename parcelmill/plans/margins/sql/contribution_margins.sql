WITH accounts AS (
    SELECT abr, scope, months, sum(units) AS units, sum(revenue) AS revenue, sum(cost) AS cost,
        bool_and(billed) AS uncosted, NOT bool_or(billed) AS unbilled
    FROM ${regular_ledger} bookings
    JOIN (VALUES ('paket'), ('kunde')) scopes (scope) ON scope = 'kunde' OR produkt_id = 1
    JOIN (VALUES (12, 202305), (6, 202311)) horizons (months, since) ON monat BETWEEN since AND 202404
    GROUP BY ALL
)
SELECT
    left(abr, 10) AS ekpnr,
    scope,
    months,
    sum(units)::BIGINT AS absatz,
    sum(revenue)::DOUBLE AS umsatz,
    sum(cost)::DOUBLE AS kosten,
    sum(revenue - cost)::DOUBLE AS db2,
    CASE WHEN kosten > 0 THEN umsatz / kosten END AS kdg2,
    coalesce(sum(revenue) FILTER (uncosted), 0)::DOUBLE AS uncosted_umsatz,
    coalesce(sum(cost) FILTER (unbilled), 0)::DOUBLE AS unbilled_kosten
FROM accounts
GROUP BY 1, 2, 3
