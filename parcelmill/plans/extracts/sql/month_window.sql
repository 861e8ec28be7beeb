SELECT * FROM process_costs WHERE monat BETWEEN 202305 AND 202404
