WITH keyed (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'account_contracts', abrnr, count(*), count(DISTINCT t)
    FROM account_contracts t GROUP BY abrnr
    UNION ALL
    SELECT 'customer_groups', ag_ekp, count(*), count(DISTINCT t)
    FROM customer_groups t GROUP BY ag_ekp
    UNION ALL
    SELECT 'account_lists', abrnr, count(*), count(DISTINCT t)
    FROM account_lists t WHERE liste = 'since' GROUP BY abrnr
)
SELECT * FROM keyed WHERE key_value IS NOT NULL AND row_count > 1
