SELECT
    table_name, coalesce(rv_ekp, left(abrnr, 10)) AS ekpnr, left(abrnr, 10) AS ag_ekp,
    count(*) AS row_count
FROM ${account_table_keys} keyed
LEFT JOIN (SELECT DISTINCT abrnr, rv_ekp FROM account_contracts) holders USING (abrnr)
GROUP BY 1, 2, 3
