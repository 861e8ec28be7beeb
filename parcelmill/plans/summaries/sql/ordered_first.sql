SELECT
    kalknr,
    first(pl ORDER BY abrnr, pl) FILTER (pl IS NOT NULL) AS pl,
    first(rv_ekp ORDER BY abrnr, rv_ekp) FILTER (rv_ekp IS NOT NULL) AS rv_ekp
FROM account_contracts
WHERE kalknr IS NOT NULL AND abrnr IS NOT NULL
GROUP BY kalknr
