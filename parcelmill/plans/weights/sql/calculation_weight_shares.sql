WITH mapped AS (
    SELECT
        *,
        gewicht_bis01kg + gewicht_bis02kg + gewicht_bis05kg
            + gewicht_bis10kg + gewicht_bis20kg + gewicht_ue20kg AS parcels
    FROM ${parcel_weight_histogram} histogram
    JOIN (SELECT DISTINCT abrnr, kalknr FROM ${account_mapping}) mapping USING (abrnr)
    WHERE kalknr IS NOT NULL
)
SELECT
    ekpnr, kalknr, count(*) AS accounts, sum(parcels)::BIGINT AS anz_sdg,
    sum(gewicht_sum) / anz_sdg AS gewicht_avg,
    sum(gewicht_bis01kg) / anz_sdg AS anteil_gewicht_bis01kg,
    sum(gewicht_bis02kg) / anz_sdg AS anteil_gewicht_bis02kg,
    sum(gewicht_bis05kg) / anz_sdg AS anteil_gewicht_bis05kg,
    sum(gewicht_bis10kg) / anz_sdg AS anteil_gewicht_bis10kg,
    sum(gewicht_bis20kg) / anz_sdg AS anteil_gewicht_bis20kg,
    sum(gewicht_ue20kg) / anz_sdg AS anteil_gewicht_ue20kg
FROM mapped
GROUP BY ekpnr, kalknr
