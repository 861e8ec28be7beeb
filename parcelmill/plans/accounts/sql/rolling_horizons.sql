WITH aged AS (
    SELECT
        *,
        strftime(day, '%Y%m')::INT AS ref_month,
        date_diff('month', make_date(jahr_monat // 100, jahr_monat % 100, 1), day) AS age
    FROM
        ${regular_volume_rows} volumes,
        generate_series(DATE '2023-06-01', DATE '2024-05-01', INTERVAL 1 MONTH) months(day)
)
SELECT
    abrnr,
    ref_month,
    coalesce(sum(num_sendung) FILTER (age <= 1), 0)::BIGINT AS amount_01m,
    coalesce(sum(num_sendung) FILTER (age <= 3), 0)::BIGINT AS amount_03m,
    coalesce(sum(num_sendung) FILTER (age <= 6), 0)::BIGINT AS amount_06m,
    coalesce(sum(num_sendung) FILTER (age <= 9), 0)::BIGINT AS amount_09m,
    coalesce(sum(num_sendung) FILTER (age <= 12), 0)::BIGINT AS amount_12m,
    coalesce(sum(vol_ber * num_sendung), 0)::DOUBLE / nullif(amount_12m, 0) AS vol_12m_avg
FROM aged
WHERE age BETWEEN 1 AND 12
GROUP BY abrnr, ref_month
