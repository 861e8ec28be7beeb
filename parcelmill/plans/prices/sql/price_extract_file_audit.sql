SELECT
    file_name,
    count(verdict) AS records,
    count(*) FILTER (verdict = 'too_many_fields') AS too_many_fields,
    count(*) FILTER (verdict = 'bad_key') AS bad_key,
    count(*) FILTER (verdict = 'bad_amount') AS bad_amount,
    count(*) FILTER (verdict = 'bad_date') AS bad_date,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM (SELECT DISTINCT file_name FROM price_extract_lines) files
LEFT JOIN ${checked_price_records} checked USING (file_name)
GROUP BY file_name
