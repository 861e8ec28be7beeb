SELECT
    monat, produkt_id, prozessebene_id, sum(pmenge)::DOUBLE AS pmenge,
    sum(fix_kosten)::DOUBLE AS fix_kosten, sum(var_kosten)::DOUBLE AS var_kosten
FROM process_costs
GROUP BY 1, 2, 3
