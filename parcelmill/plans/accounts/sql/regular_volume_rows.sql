-- The shipment counts of whole accounts on neither exclusion list, with their recorded start.
SELECT
    *,
    (SELECT min(kunden_seit) FROM account_lists WHERE liste = 'since' AND abrnr = v.abrnr) AS since
FROM ${volume_rows} v
WHERE abrnr IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM account_lists WHERE liste IN ('promo', 'small') AND abrnr = v.abrnr
)
