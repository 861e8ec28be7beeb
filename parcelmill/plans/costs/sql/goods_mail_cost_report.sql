SELECT
    abr AS abrnr,
    left(abr, 10) AS ekpnr,
    prozessebene_id,
    sum(pmenge)::DOUBLE AS prozessmenge,
    sum(fix_kosten)::DOUBLE AS fixkosten,
    sum(var_kosten)::DOUBLE AS varkosten
FROM process_costs
WHERE produkt_id IN (34, 35) AND monat BETWEEN 202305 AND 202404
    AND abr NOT IN (SELECT abrnr FROM account_lists WHERE liste = 'promo' AND abrnr IS NOT NULL)
GROUP BY abr, prozessebene_id
