SELECT * REPLACE (
    coalesce(pl, '') AS pl,
    coalesce(material, '') AS material,
    coalesce(rv_nr, '') AS rv_nr,
    coalesce(lcode, '') AS lcode,
    coalesce(pkz, '') AS pkz,
    coalesce(kart, '') AS kart,
    coalesce(waehrg, '') AS waehrg
)
FROM price_conditions
