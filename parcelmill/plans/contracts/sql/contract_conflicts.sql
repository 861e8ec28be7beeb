WITH periods AS ${dated_contract_periods}, shared AS (
    SELECT
        a.ab_nr AS abrnr, a.rv_nr AS contract_a, b.rv_nr AS contract_b,
        greatest(a.rv_begin, b.rv_begin) AS since, least(a.rv_ende, b.rv_ende) AS until
    FROM periods a JOIN periods b ON a.ab_nr = b.ab_nr AND a.rv_nr < b.rv_nr
)
SELECT
    abrnr, contract_a, contract_b, min(since) AS first_day, max(until) AS last_day,
    bool_or(20240501 BETWEEN since AND until) AS on_reference_date
FROM shared
WHERE since <= until
GROUP BY ALL
