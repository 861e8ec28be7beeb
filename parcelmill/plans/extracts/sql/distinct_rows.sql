SELECT DISTINCT ekpnr, kalknr, abrnr FROM ${account_mapping} WHERE kalknr IS NOT NULL
