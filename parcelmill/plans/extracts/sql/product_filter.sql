SELECT abr AS abrnr, * EXCLUDE (abr) FROM process_costs WHERE produkt_id = 1
