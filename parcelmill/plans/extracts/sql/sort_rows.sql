SELECT
    row_number() OVER (ORDER BY ekpnr, abrnr, gueltig_ab_l DESC, gueltig_bis_l DESC, pl DESC)
        AS row_no,
    ekpnr, abrnr, gueltig_ab_l, gueltig_bis_l, pl
FROM price_conditions
