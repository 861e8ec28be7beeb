SELECT
    * EXCLUDE (day),
    strftime(day, '%Y%m%d')::INT AS first_day,
    strftime(last_day(day), '%Y%m%d')::INT AS last_day
FROM (
    SELECT
        *,
        CASE WHEN monat BETWEEN 101 AND 999912 AND monat % 100 BETWEEN 1 AND 12
            THEN make_date(monat // 100, monat % 100, 1)
        END AS day
    FROM cost_drivers
)
