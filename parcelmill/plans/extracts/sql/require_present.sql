SELECT *
FROM customer_groups
WHERE coalesce(mac_code, konzern_code) IS NOT NULL AND coalesce(mac_name, konzern_name) IS NOT NULL
