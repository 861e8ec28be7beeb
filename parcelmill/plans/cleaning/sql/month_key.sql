SELECT
    ekpnr, vbeln, posnr,
    strftime(gueltig_von, '%Y%m')::INT AS first_month,
    strftime(gueltig_bis, '%Y%m')::INT AS last_month,
    strftime(gueltig_bis - INTERVAL 3 MONTH, '%Y%m')::INT AS renewal_month
FROM contract_partners
