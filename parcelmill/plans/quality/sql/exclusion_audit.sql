-- IN is null for a null account exactly if the list has an entry.
WITH listed AS (
    SELECT * FROM account_lists WHERE abrnr IS NOT NULL
), costs AS (
    SELECT abr IN (SELECT abrnr FROM listed WHERE liste = 'promo') AS hit FROM process_costs
), volumes AS (
    SELECT abrnr IN (SELECT abrnr FROM listed WHERE liste IN ('promo', 'small')) AS hit
    FROM ${volume_rows}
), prices AS (
    SELECT abrnr IN (SELECT abrnr FROM listed WHERE liste = 'small') AS hit FROM price_conditions
), counts (table_name, rows_in, removed_listed, removed_null) AS (
    SELECT 'process_costs', count(*), count(*) FILTER (hit), count(*) - count(hit) FROM costs
    UNION ALL
    SELECT 'monthly_volume', count(*), count(*) FILTER (hit), count(*) - count(hit) FROM volumes
    UNION ALL
    SELECT 'price_conditions', count(*), count(*) FILTER (hit), 0 FROM prices
)
SELECT *, rows_in - removed_listed - removed_null AS rows_out FROM counts
