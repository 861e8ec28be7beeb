SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN COLUMNS(*) END
FROM customer_groups
