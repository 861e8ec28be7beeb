SELECT
    coalesce(rv_ekp, left(abr, 10)) AS ekpnr,
    prozessebene_id,
    count(DISTINCT left(abr, 10)) AS customers,
    count(DISTINCT abr) AS accounts,
    sum(pmenge)::DOUBLE AS prozessmenge,
    sum(fix_kosten)::DOUBLE AS fixkosten,
    sum(var_kosten)::DOUBLE AS varkosten
FROM ${regular_bookings} bookings
LEFT JOIN (SELECT DISTINCT abrnr, rv_ekp FROM account_contracts) holders ON abr = abrnr
GROUP BY 1, 2
