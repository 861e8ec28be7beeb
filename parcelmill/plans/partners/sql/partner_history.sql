WITH versions AS (
    SELECT *
    FROM contract_partners
    WHERE gueltig_von IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ekpnr, vbeln, posnr, gueltig_von ORDER BY gueltig_bis DESC, partner_id DESC
    ) = 1
)
SELECT
    ekpnr, vbeln, posnr, gueltig_von,
    least(gueltig_bis, lead(gueltig_von) OVER item - 1) AS valid_to,
    partner_id,
    (row_number() OVER item)::INT AS version_no,
    lead(gueltig_von) OVER item IS NULL AS is_latest
FROM versions
WINDOW item AS (PARTITION BY ekpnr, vbeln, posnr ORDER BY gueltig_von)
