SELECT *
FROM account_contracts
WHERE regexp_full_match(ekpnr, '[ \t]*\+?[0-9]+[ \t]*')
    AND try_cast(ekpnr AS BIGINT) BETWEEN 5000000000 AND 7000000000
