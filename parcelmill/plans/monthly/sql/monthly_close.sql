SELECT *, false AS reused
FROM (
    SELECT * FROM ${monthly_refresh}
    UNION ALL SELECT 'calculation_actual_costs', count(*), 7, NULL FROM ${calculation_actual_costs}
    UNION ALL SELECT 'target_cost_estimate', count(*), 10, NULL FROM ${target_cost_estimate}
    UNION ALL SELECT 'customer_cost_data', count(*), 20, NULL FROM ${customer_cost_data}
    UNION ALL SELECT 'current_price_list', count(*), 6, count(*) FROM ${current_price_list}
    UNION ALL SELECT 'pricing_fact_sheet', count(*), 10, NULL FROM ${pricing_fact_sheet}
)
