SELECT * FROM price_conditions
