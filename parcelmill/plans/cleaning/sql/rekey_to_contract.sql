SELECT c.* REPLACE (coalesce(rv_ekp, left(c.abrnr, 10)) AS ekpnr), left(c.abrnr, 10) AS ag_ekp
FROM price_conditions c
LEFT JOIN (SELECT DISTINCT abrnr, rv_ekp FROM account_contracts) holders ON holders.abrnr = c.abrnr
