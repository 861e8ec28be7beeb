WITH shapes (table_name, row_count, column_count) AS (
    SELECT 'active_contracts', count(*), 4 FROM ${active_contracts}
    UNION ALL SELECT 'cost_report', count(*), 6 FROM ${cost_report}
    UNION ALL SELECT 'cost_driver_report', count(*), 7 FROM ${cost_driver_report}
    UNION ALL SELECT 'delivery_report', count(*), 3 FROM ${delivery_report}
    UNION ALL SELECT 'customer_group_dim', count(*), 7 FROM ${customer_group_dim}
    UNION ALL SELECT 'current_partners', count(*), 6 FROM ${current_partners}
    UNION ALL SELECT 'parcel_weight_histogram', count(*), 9 FROM ${parcel_weight_histogram}
    UNION ALL SELECT 'account_profile', count(*), 39 FROM ${account_profile}
    UNION ALL SELECT 'account_mapping', count(*), 4 FROM ${account_mapping}
    UNION ALL SELECT 'weight_shares', count(*), 18 FROM ${weight_shares}
    UNION ALL SELECT 'weight_distribution', count(*), 8 FROM ${weight_distribution}
)
SELECT
    *,
    CASE WHEN table_name IN ('cost_report', 'parcel_weight_histogram', 'weight_distribution')
        THEN row_count
    END AS published_rows
FROM shapes
