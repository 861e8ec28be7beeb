SELECT regexp_replace(COLUMNS(*)::VARCHAR, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
FROM framework_contracts
