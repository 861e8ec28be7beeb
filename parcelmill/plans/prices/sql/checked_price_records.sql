-- The records of the price files with typed values and the first check that each fails.
WITH cleaned AS (
    SELECT
        file_name, line_no, too_long,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (file_name, line_no, too_long)),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ), '')
    FROM ${price_file_records}
), judged AS (
    SELECT
        *,
        CASE
            WHEN too_long THEN 'too_many_fields'
            WHEN regexp_full_match(ekpnr, '0+') OR NOT regexp_full_match(
                concat(ekpnr, ' ', verf, ' ', teiln), '[0-9]{1,10} [0-9]{1,2} [0-9]{1,2}'
            ) THEN 'bad_key'
            WHEN NOT regexp_full_match(betrag, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}')
                OR len(regexp_replace(betrag, '[^0-9]', '', 'g')) > 18 THEN 'bad_amount'
            WHEN len(list_filter(
                [gueltig_ab_l, gueltig_bis_l, gueltig_ab_r, gueltig_bis_r],
                lambda day: day LIKE '%.0000'
                    OR day IS DISTINCT FROM strftime(try_strptime(day, '%d.%m.%Y'), '%d.%m.%Y')
            )) > 0 THEN 'bad_date'
            ELSE 'accepted'
        END AS verdict
    FROM cleaned
)
SELECT
    file_name, line_no, verdict,
    lpad(ekpnr, 10, '0') || lpad(verf, 2, '0') || lpad(teiln, 2, '0') AS abrnr,
    lpad(ekpnr, 10, '0') AS ekpnr, lpad(verf, 2, '0') AS verf, lpad(teiln, 2, '0') AS teiln,
    rv_nr, pl, material,
    try_cast(replace(replace(betrag, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS betrag,
    try_strptime(gueltig_ab_l, '%d.%m.%Y')::DATE AS gueltig_ab_l,
    try_strptime(gueltig_bis_l, '%d.%m.%Y')::DATE AS gueltig_bis_l,
    try_strptime(gueltig_ab_r, '%d.%m.%Y')::DATE AS gueltig_ab_r,
    try_strptime(gueltig_bis_r, '%d.%m.%Y')::DATE AS gueltig_bis_r
FROM judged
