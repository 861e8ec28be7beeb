WITH counts (kind, table_name, row_count, names, filled) AS (
    SELECT 'file', 'active_contracts', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${active_contracts}) c
    UNION ALL
    SELECT 'file', 'cost_report', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${cost_report}) c
    UNION ALL
    SELECT 'file', 'cost_driver_report', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${cost_driver_report}) c
    UNION ALL
    SELECT 'file', 'delivery_report', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${delivery_report}) c
    UNION ALL
    SELECT 'file', 'customer_group_dim', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${customer_group_dim}) c
    UNION ALL
    SELECT 'file', 'current_partners', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${current_partners}) c
    UNION ALL
    SELECT 'file', 'parcel_weight_histogram', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${parcel_weight_histogram}) c
    UNION ALL
    SELECT 'file', 'account_profile', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${account_profile}) c
    UNION ALL
    SELECT 'file', 'account_mapping', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${account_mapping}) c
    UNION ALL
    SELECT 'file', 'weight_shares', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${weight_shares}) c
    UNION ALL
    SELECT 'file', 'weight_distribution', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${weight_distribution}) c
    UNION ALL
    SELECT 'table', 'customer_group_dim', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${customer_group_dim}) c
    UNION ALL
    SELECT 'table', 'current_partners', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${current_partners}) c
    UNION ALL
    SELECT 'table', 'account_month_base', n, struct_keys(c)[2:], [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${account_month_base}) c
)
SELECT
    kind,
    table_name,
    if(kind = 'file', 'paket/data/' || table_name || '.parquet', 'm202405_' || table_name) AS location,
    row_count,
    array_to_string(names, ',') AS column_names,
    (row_count * len(names) - list_sum(filled))::BIGINT AS null_cells
FROM counts
