WITH known AS (
    SELECT * FROM price_conditions UNION ALL BY NAME SELECT * FROM ${price_extract_load}
), stored AS ${current_price_list}, updated AS (
    WITH price_conditions AS (SELECT * FROM known) SELECT * FROM ${current_price_list}
)
SELECT
    changed.*,
    stored.pl AS pl_old,
    CASE WHEN stored.kalknr IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (FROM updated EXCEPT FROM stored) changed
LEFT JOIN stored ON stored.ekpnr = changed.ekpnr AND stored.kalknr = changed.kalknr
