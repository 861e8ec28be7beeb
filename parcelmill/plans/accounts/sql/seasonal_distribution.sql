WITH kept AS (
    SELECT ekpnr, jahr_monat, sum(num_sendung) AS n
    FROM ${volume_rows}
    WHERE jahr_monat BETWEEN 202305 AND 202404
        AND verfa = '01' AND ekpnr IS NOT NULL AND num_sendung > 0
    GROUP BY 1, 2
), grid AS (
    SELECT ekpnr, unnest(range(202305, 202313) || range(202401, 202405))::INT AS jahr_monat
    FROM (SELECT DISTINCT ekpnr FROM kept)
)
SELECT
    ekpnr,
    jahr_monat,
    coalesce(n, 0)::BIGINT AS shipments,
    shipments / sum(n) OVER (PARTITION BY ekpnr) AS anteil,
    sum(shipments) OVER (PARTITION BY jahr_monat) / sum(n) OVER () AS anteil_all,
    row_number() OVER (PARTITION BY ekpnr ORDER BY shipments DESC, jahr_monat) = 1 AS is_peak
FROM grid LEFT JOIN kept USING (ekpnr, jahr_monat)
