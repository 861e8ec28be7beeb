SELECT *
FROM price_conditions c
WHERE NOT EXISTS (FROM account_lists WHERE liste = 'small' AND abrnr = c.abrnr)
