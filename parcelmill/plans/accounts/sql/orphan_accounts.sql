WITH shipping AS (
    SELECT abrnr, sum(coalesce(num_sendung, 0))::BIGINT AS shipments
    FROM ${volume_rows}
    WHERE abrnr IS NOT NULL AND jahr_monat BETWEEN 202305 AND 202404
    GROUP BY abrnr
), flagged AS (
    SELECT
        *,
        NOT EXISTS (FROM account_contracts WHERE abrnr = s.abrnr) AS no_contract,
        NOT EXISTS (
            FROM account_contracts WHERE abrnr = s.abrnr AND kalknr IS NOT NULL
        ) AS no_calculation,
        NOT EXISTS (
            FROM account_lists WHERE abrnr = s.abrnr AND liste = 'since' AND kunden_seit IS NOT NULL
        ) AS no_start,
        NOT EXISTS (FROM price_conditions WHERE abrnr = s.abrnr) AS no_price
    FROM shipping s
)
SELECT * FROM flagged WHERE no_contract OR no_calculation OR no_start OR no_price
