SELECT abrnr, jahr_monat, vol_ber, num_sendung FROM ${volume_rows}
