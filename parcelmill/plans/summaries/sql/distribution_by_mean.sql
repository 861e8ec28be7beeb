SELECT
    gewicht_avg AS gewicht_avg_est,
    count(*) AS anz_kunde,
    round_even(sum(COLUMNS('^(anteil_.*)')::DECIMAL(18, 6))::DOUBLE / count(*) * 1e6, 0) / 1e6
        AS '\1_est'
FROM ${row_shares}
GROUP BY gewicht_avg
