WITH shipped AS (
    SELECT abrnr, jahr_monat, sum(coalesce(num_sendung, 0))::BIGINT AS shipments
    FROM ${volume_rows}
    WHERE abrnr IS NOT NULL AND verfa = '01' AND jahr_monat BETWEEN 202305 AND 202404
    GROUP BY 1, 2
)
SELECT s.*, pl, gueltig_ab, gueltig_bis
FROM shipped s LEFT JOIN ${resolve_validity} c
    ON c.abrnr = s.abrnr
    AND gueltig_ab <= make_date(jahr_monat // 100, jahr_monat % 100, 1)
    AND gueltig_bis >= make_date(jahr_monat // 100, jahr_monat % 100, 1)
QUALIFY row_number() OVER (
    PARTITION BY s.abrnr, jahr_monat ORDER BY gueltig_ab DESC, gueltig_bis DESC, pl DESC
) = 1
