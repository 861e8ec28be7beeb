SELECT
    table_name, ekpnr, sum(restored)::BIGINT AS restored_rows, sum(rekeyed)::BIGINT AS rekeyed_rows
FROM (
    SELECT table_name, ekpnr, 1 AS restored, 0 AS rekeyed FROM ${account_table_keys}
    UNION ALL
    SELECT table_name, ekpnr, 0, row_count FROM ${rekey_tables}
)
GROUP BY table_name, ekpnr
