SELECT * EXCLUDE (line_no, verdict) FROM ${checked_price_records} WHERE verdict = 'accepted'
