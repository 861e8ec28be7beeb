SELECT totals.*, CASE WHEN jahr_monat < since THEN jahr_monat ELSE since END AS kunden_seit
FROM ${weighted_total} totals
LEFT JOIN (
    SELECT abrnr, min(kunden_seit) AS since FROM account_lists WHERE liste = 'since' GROUP BY abrnr
) starts USING (abrnr)
