SELECT
    jahr_monat, abrnr, ekpnr, verfa, teiln,
    sum(vol_ber * num_sendung)::DOUBLE AS vol_ber, sum(num_sendung)::BIGINT AS num_sendung
FROM ${volume_rows}
WHERE abrnr IS NOT NULL AND jahr_monat BETWEEN 202305 AND 202404
GROUP BY ALL
