-- The year's parcel cost bookings of known accounts that are not promotional.
SELECT *, coalesce(fix_kosten, 0)::DECIMAL(28, 4) + coalesce(var_kosten, 0) AS cost
FROM process_costs
WHERE produkt_id = 1 AND monat BETWEEN 202305 AND 202404 AND abr IS NOT NULL
    AND abr NOT IN (SELECT abrnr FROM account_lists WHERE liste = 'promo' AND abrnr IS NOT NULL)
