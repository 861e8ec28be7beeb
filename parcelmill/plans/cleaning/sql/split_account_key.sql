SELECT *, left(abr, 10) AS ekpnr, substr(abr, 11, 2) AS verfa FROM cost_drivers
