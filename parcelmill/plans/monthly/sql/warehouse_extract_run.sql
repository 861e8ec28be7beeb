SELECT
    'customer_group_dim' AS table_name, count(*) AS row_count, 7 AS column_count,
    count(DISTINCT ag_ekp) AS customers
FROM ${customer_group_dim}
UNION ALL
SELECT 'current_partners', count(*), 6, count(DISTINCT ekpnr) FROM ${current_partners}
UNION ALL
SELECT 'parcel_weight_histogram', count(*), 9, count(DISTINCT ekpnr) FROM ${parcel_weight_histogram}
