WITH sizes (table_name, row_count) AS (
    SELECT 'parcel_scans', count(*) FROM parcel_scans
    UNION ALL SELECT 'announcements', count(*) FROM announcements
    UNION ALL SELECT 'process_costs', count(*) FROM process_costs
    UNION ALL SELECT 'cost_drivers', count(*) FROM cost_drivers
    UNION ALL SELECT 'monthly_volume', count(*) FROM monthly_volume
    UNION ALL SELECT 'account_lists', count(*) FROM account_lists
    UNION ALL SELECT 'framework_contracts', count(*) FROM framework_contracts
    UNION ALL SELECT 'account_contracts', count(*) FROM account_contracts
    UNION ALL SELECT 'contract_partners', count(*) FROM contract_partners
    UNION ALL SELECT 'customer_groups', count(*) FROM customer_groups
    UNION ALL SELECT 'price_conditions', count(*) FROM price_conditions
    UNION ALL SELECT 'price_extract_lines', count(*) FROM price_extract_lines
)
SELECT table_name, row_count, count(*)::INT AS column_count
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
