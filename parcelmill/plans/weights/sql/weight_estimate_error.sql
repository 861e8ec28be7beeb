SELECT DISTINCT
    abrnr, anz_sdg, gewicht_avg, anz_kunde,
    (
        abs(anteil_gewicht_bis01kg::DECIMAL(9, 6) - anteil_gewicht_bis01kg_est::DECIMAL(9, 6))
        + abs(anteil_gewicht_bis02kg::DECIMAL(9, 6) - anteil_gewicht_bis02kg_est::DECIMAL(9, 6))
        + abs(anteil_gewicht_bis05kg::DECIMAL(9, 6) - anteil_gewicht_bis05kg_est::DECIMAL(9, 6))
        + abs(anteil_gewicht_bis10kg::DECIMAL(9, 6) - anteil_gewicht_bis10kg_est::DECIMAL(9, 6))
        + abs(anteil_gewicht_bis20kg::DECIMAL(9, 6) - anteil_gewicht_bis20kg_est::DECIMAL(9, 6))
        + abs(anteil_gewicht_ue20kg::DECIMAL(9, 6) - anteil_gewicht_ue20kg_est::DECIMAL(9, 6))
    )::DOUBLE / 2 AS misplaced_share
FROM ${weight_shares} shares JOIN ${weight_distribution} typical ON gewicht_avg_est = gewicht_avg
