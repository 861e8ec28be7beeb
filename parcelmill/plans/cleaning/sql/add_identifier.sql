SELECT *, concat(ekpnr, '-', vbeln, '-', posnr) AS identifier FROM contract_partners
