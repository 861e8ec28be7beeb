SELECT monat, produkt_id, sum(CASE WHEN prozessstufe_id = 6 THEN pmenge ELSE 0 END)::DOUBLE AS rz
FROM process_costs
GROUP BY 1, 2
