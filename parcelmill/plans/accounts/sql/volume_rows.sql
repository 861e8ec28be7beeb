-- The shipment counts with their account and calendar month; null where there is none.
SELECT
    auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr,
    auftraggeber_ekp AS ekpnr,
    auftraggeber_verfahren AS verfa,
    auftraggeber_teilnahme AS teiln,
    CASE WHEN jahr BETWEEN 1 AND 9999 AND monat BETWEEN 1 AND 12
        THEN jahr * 100 + monat
    END AS jahr_monat,
    vol_ber,
    num_sendung
FROM monthly_volume
