-- The framework-contract rows whose bounds are real dates in the right order.
SELECT
    *,
    try_strptime(printf('%08d', rv_begin), '%Y%m%d')::DATE AS first_date,
    try_strptime(printf('%08d', rv_ende), '%Y%m%d')::DATE AS last_date
FROM framework_contracts
WHERE ab_nr IS NOT NULL AND rv_nr IS NOT NULL AND rv_begin >= 10101 AND first_date <= last_date
