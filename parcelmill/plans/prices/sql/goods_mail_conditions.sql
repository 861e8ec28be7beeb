WITH kept AS (
    SELECT * REPLACE (coalesce(pl, '') AS pl, coalesce(material, '') AS material)
    FROM price_conditions c
    WHERE NOT EXISTS (FROM account_lists WHERE liste = 'small' AND abrnr = c.abrnr)
        AND regexp_full_match(verf, '[\t-\r\x{85}\pZ]*62[\t-\r\x{85}\pZ]*')
), judged AS (
    SELECT
        *,
        CASE
            WHEN pl IN ('PA', 'PB') THEN 'listed'
            WHEN gueltig_ab_l > gueltig_ab_r THEN 'left'
            WHEN gueltig_ab_l < gueltig_ab_r THEN 'right'
        END AS choice
    FROM kept
    WHERE material IN ('', 'M1', 'M2')
)
SELECT
    ekpnr,
    ekpnr || verf || teiln AS abrnr,
    material,
    CASE choice WHEN 'listed' THEN pl ELSE '' END AS pl,
    CASE choice WHEN 'right' THEN gueltig_ab_r ELSE coalesce(gueltig_ab_l, gueltig_ab_r) END
        AS gueltig_ab,
    CASE choice
        WHEN 'listed' THEN coalesce(gueltig_bis_l, gueltig_bis_r)
        WHEN 'left' THEN gueltig_bis_l
        WHEN 'right' THEN gueltig_bis_r
        ELSE coalesce(gueltig_bis_r, gueltig_bis_l)
    END AS gueltig_bis
FROM judged
