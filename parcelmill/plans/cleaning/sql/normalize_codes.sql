WITH padded AS (
    SELECT
        *,
        regexp_extract(ekpnr, '^[+-]?') || repeat('0', greatest(10 - len(ekpnr), 0))
            || regexp_replace(ekpnr, '^[+-]', '') AS code
    FROM account_contracts
)
SELECT
    abrnr,
    ekpnr AS ekpnr_raw,
    CASE WHEN regexp_full_match(ekpnr, '[\t-\r\x{85}\pZ]*') OR code = '0000000000'
        THEN ' ' ELSE code
    END AS ekpnr
FROM padded
