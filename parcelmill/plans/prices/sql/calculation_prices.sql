-- The price list that follows from resolved conditions, which the caller names `conditions`.
WITH accounts AS (
    SELECT *
    FROM conditions
    QUALIFY row_number() OVER (
        PARTITION BY ekpnr, abrnr ORDER BY gueltig_ab DESC, gueltig_bis DESC, pl DESC
    ) = 1
)
SELECT
    accounts.ekpnr,
    kalknr,
    min(abrnr) AS abrnr,
    first(gueltig_ab ORDER BY accounts.abrnr) FILTER (gueltig_ab IS NOT NULL) AS gueltig_ab,
    max(gueltig_bis) AS gueltig_bis,
    first(pl ORDER BY accounts.abrnr) AS pl
FROM accounts JOIN ${account_mapping} mapping USING (abrnr)
WHERE kalknr IS NOT NULL
GROUP BY 1, 2
