WITH counted AS (
    SELECT
        *,
        gewicht_bis01kg + gewicht_bis02kg + gewicht_bis05kg
            + gewicht_bis10kg + gewicht_bis20kg + gewicht_ue20kg AS anz_sdg
    FROM ${bucket_histogram}
)
SELECT
    *,
    round_even(gewicht_sum / anz_sdg * 10, 0) / 10 AS gewicht_avg,
    round_even(gewicht_bis01kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_bis01kg,
    round_even(gewicht_bis02kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_bis02kg,
    round_even(gewicht_bis05kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_bis05kg,
    round_even(gewicht_bis10kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_bis10kg,
    round_even(gewicht_bis20kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_bis20kg,
    round_even(gewicht_ue20kg / anz_sdg * 1e6, 0) / 1e6 AS anteil_gewicht_ue20kg
FROM counted
