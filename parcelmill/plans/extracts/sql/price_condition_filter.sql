SELECT * REPLACE (coalesce(pl, '') AS pl, coalesce(material, '') AS material)
FROM price_conditions
WHERE regexp_full_match(verf, '[\t-\r\x{85}\pZ]*01[\t-\r\x{85}\pZ]*')
    AND (material IS NULL OR material IN ('', 'M1', 'M2') OR regexp_matches(pl, '[IBCDFL]'))
