SELECT
    abrnr,
    coalesce(sum(vol_ber * num_sendung), 0)::DOUBLE AS vol_ber,
    coalesce(sum(num_sendung), 0)::BIGINT AS num_sendung,
    min(CASE WHEN jahr_monat < since THEN jahr_monat ELSE since END) AS kunden_seit
FROM ${regular_volume_rows}
WHERE jahr_monat BETWEEN 202305 AND 202404
GROUP BY abrnr
