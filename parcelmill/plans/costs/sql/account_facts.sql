-- Costs, units and shipments of every parcel account that is not promotional.
WITH costs AS (
    SELECT
        abr,
        coalesce(sum(pmenge) FILTER (prozessstufe_id = 6), 0) AS rz,
        sum(coalesce(fix_kosten, 0)) AS fixed,
        sum(coalesce(var_kosten, 0)) AS variable
    FROM ${regular_bookings}
    GROUP BY abr
), shipped AS (
    SELECT
        abrnr AS abr,
        sum(num_sendung) AS shipments,
        sum(vol_ber * num_sendung)::DOUBLE
            / nullif(sum(num_sendung) FILTER (vol_ber IS NOT NULL), 0) AS shipment_litres
    FROM ${volume_rows}
    WHERE verfa = '01' AND jahr_monat BETWEEN 202305 AND 202404
    GROUP BY abrnr
)
SELECT
    *,
    left(abr, 10) AS ekpnr,
    CASE WHEN menge > 0 THEN menge WHEN shipments > 0 THEN shipments ELSE 0 END AS units,
    round_even(
        CASE WHEN raummass > 0 THEN raummass WHEN shipment_litres > 0 THEN shipment_litres END
        * 1e4, 0
    ) / 1e4 AS litres
FROM costs FULL JOIN ${account_units} counted USING (abr) FULL JOIN shipped USING (abr)
WHERE abr IS NOT NULL
    AND abr NOT IN (SELECT abrnr FROM account_lists WHERE liste = 'promo' AND abrnr IS NOT NULL)
