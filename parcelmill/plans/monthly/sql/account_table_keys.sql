-- The account and customer of every row in the tables that can be re-keyed.
SELECT 'price_conditions' AS table_name, abrnr, ekpnr FROM price_conditions
UNION ALL SELECT 'cost_report', abrnr, ekpnr FROM ${cost_report}
UNION ALL SELECT 'cost_driver_report', abrnr, ekpnr FROM ${cost_driver_report}
UNION ALL SELECT 'delivery_report', abrnr, ekpnr FROM ${delivery_report}
UNION ALL SELECT 'parcel_weight_histogram', abrnr, ekpnr FROM ${parcel_weight_histogram}
UNION ALL SELECT 'account_profile', abrnr, ekpnr FROM ${account_profile}
