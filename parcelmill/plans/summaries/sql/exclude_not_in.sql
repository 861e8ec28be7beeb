SELECT abr AS abrnr, sum(absatz)::BIGINT AS absatz
FROM cost_drivers
WHERE abr NOT IN (SELECT abrnr FROM account_lists WHERE liste = 'promo' AND abrnr IS NOT NULL)
GROUP BY abr
