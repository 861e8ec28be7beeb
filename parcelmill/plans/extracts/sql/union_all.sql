SELECT * FROM price_conditions
UNION ALL BY NAME
SELECT * EXCLUDE (verdict) FROM ${checked_price_records} WHERE verdict = 'accepted'
