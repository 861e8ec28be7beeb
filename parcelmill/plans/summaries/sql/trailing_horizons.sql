WITH kept AS (
    SELECT *, jahr_monat AS m, num_sendung AS n, vol_ber * num_sendung AS litres
    FROM ${regular_volume_rows}
    WHERE jahr_monat BETWEEN 202305 AND 202404
)
SELECT
    ekpnr, verfa,
    min(CASE WHEN m < since THEN m ELSE since END) AS kunden_seit,
    CASE WHEN kunden_seit <= 202404
        THEN coalesce(sum(n) FILTER (m >= 202404), 0)::BIGINT END AS amount_01m,
    round_even(coalesce(sum(litres) FILTER (m >= 202404), 0)::DOUBLE
        / nullif(amount_01m, 0) * 100, 0) / 100 AS vol_01m_avg,
    CASE WHEN kunden_seit <= 202402
        THEN coalesce(sum(n) FILTER (m >= 202402), 0)::BIGINT END AS amount_03m,
    round_even(coalesce(sum(litres) FILTER (m >= 202402), 0)::DOUBLE
        / nullif(amount_03m, 0) * 100, 0) / 100 AS vol_03m_avg,
    CASE WHEN kunden_seit <= 202311
        THEN coalesce(sum(n) FILTER (m >= 202311), 0)::BIGINT END AS amount_06m,
    round_even(coalesce(sum(litres) FILTER (m >= 202311), 0)::DOUBLE
        / nullif(amount_06m, 0) * 100, 0) / 100 AS vol_06m_avg,
    CASE WHEN kunden_seit <= 202308
        THEN coalesce(sum(n) FILTER (m >= 202308), 0)::BIGINT END AS amount_09m,
    round_even(coalesce(sum(litres) FILTER (m >= 202308), 0)::DOUBLE
        / nullif(amount_09m, 0) * 100, 0) / 100 AS vol_09m_avg,
    CASE WHEN kunden_seit <= 202305
        THEN coalesce(sum(n) FILTER (m >= 202305), 0)::BIGINT END AS amount_12m,
    round_even(coalesce(sum(litres) FILTER (m >= 202305), 0)::DOUBLE
        / nullif(amount_12m, 0) * 100, 0) / 100 AS vol_12m_avg
FROM kept
GROUP BY ekpnr, verfa
