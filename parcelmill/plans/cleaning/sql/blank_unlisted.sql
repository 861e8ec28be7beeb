SELECT abrnr, pl AS pl_raw, CASE WHEN pl IN ('L1', 'IA') THEN pl ELSE '' END AS pl
FROM price_conditions
