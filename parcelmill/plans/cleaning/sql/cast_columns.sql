SELECT * REPLACE (
    try_cast(regexp_extract(ekpnr, '^[\x00- ]*([+-]?[0-9]+)[\x00- ]*$', 1) AS BIGINT) AS ekpnr,
    try_cast(regexp_extract(rv_ekp, '^[\x00- ]*([+-]?[0-9]+)[\x00- ]*$', 1) AS BIGINT) AS rv_ekp
)
FROM account_contracts
