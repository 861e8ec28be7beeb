-- Revenue and cost bookings of the known accounts that are not promotional.
SELECT *
FROM (
    SELECT abr, monat, produkt_id, true AS billed, coalesce(absatz, 0) AS units,
        coalesce(umsatz, 0) AS revenue, 0 AS cost
    FROM account_revenue
    UNION ALL
    SELECT abr, monat, produkt_id, false, 0, 0, coalesce(fix_kosten, 0) + coalesce(var_kosten, 0)
    FROM process_costs
)
WHERE abr IS NOT NULL
    AND abr NOT IN (SELECT abrnr FROM account_lists WHERE liste = 'promo' AND abrnr IS NOT NULL)
