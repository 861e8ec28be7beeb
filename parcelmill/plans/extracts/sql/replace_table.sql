SELECT abrnr, min(kunden_seit) AS kunden_seit
FROM account_lists
WHERE liste = 'since' AND abrnr IS NOT NULL AND kunden_seit IS NOT NULL
GROUP BY abrnr
