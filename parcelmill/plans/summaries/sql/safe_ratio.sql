SELECT
    produkt_id, prozessstufe_id,
    coalesce(sum(fix_kosten), 0)::DOUBLE / nullif(sum(pmenge), 0) AS fix_kosten_per_unit,
    coalesce(sum(var_kosten), 0)::DOUBLE / nullif(sum(pmenge), 0) AS var_kosten_per_unit
FROM process_costs
GROUP BY 1, 2
