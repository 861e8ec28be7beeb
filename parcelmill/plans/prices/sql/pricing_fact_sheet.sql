WITH accounts AS (
    SELECT DISTINCT ekpnr, kalknr, abrnr
    FROM ${account_mapping}
    WHERE verfa = '01' AND kalknr IS NOT NULL
), shipped AS (
    SELECT abrnr, sum(amount_12m) AS amount FROM ${account_profile} GROUP BY abrnr
), costed AS (
    SELECT abrnr, sum(term::DECIMAL(28, 4)) AS cost
    FROM (SELECT abrnr, unnest([fixkosten, varkosten]) AS term FROM ${cost_report})
    GROUP BY abrnr
), weighed AS (
    SELECT
        abrnr,
        sum(gewicht_sum) AS kg,
        sum(gewicht_bis01kg + gewicht_bis02kg + gewicht_bis05kg
            + gewicht_bis10kg + gewicht_bis20kg + gewicht_ue20kg) AS parcels
    FROM ${parcel_weight_histogram}
    GROUP BY abrnr
), sheets AS (
    SELECT
        ekpnr, kalknr, count(*) AS accounts, sum(amount)::BIGINT AS shipments,
        sum(cost)::DOUBLE AS kosten, sum(parcels)::BIGINT AS weighed_parcels,
        sum(kg) / weighed_parcels AS gewicht_avg
    FROM accounts
    LEFT JOIN shipped USING (abrnr)
    LEFT JOIN costed USING (abrnr)
    LEFT JOIN weighed USING (abrnr)
    GROUP BY ekpnr, kalknr
)
SELECT sheets.*, pl, gueltig_ab, gueltig_bis
FROM sheets LEFT JOIN ${current_price_list} prices USING (ekpnr, kalknr)
