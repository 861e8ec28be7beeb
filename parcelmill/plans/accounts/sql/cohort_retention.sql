WITH starts AS (
    SELECT abrnr, min(kunden_seit) AS cohort
    FROM account_lists
    WHERE liste = 'since' AND abrnr IS NOT NULL
    GROUP BY abrnr
    HAVING cohort BETWEEN 202201 AND 202404 AND cohort % 100 BETWEEN 1 AND 12
), grid AS (
    SELECT * FROM starts JOIN range(202201, 202405) months(jahr_monat) ON jahr_monat >= cohort
    WHERE jahr_monat % 100 BETWEEN 1 AND 12
), activity AS (
    SELECT * FROM ${volume_rows} WHERE num_sendung > 0
)
SELECT
    cohort,
    ((jahr_monat // 100 - cohort // 100) * 12 + jahr_monat % 100 - cohort % 100)::INT
        AS months_since,
    count(DISTINCT abrnr) AS cohort_accounts,
    count(DISTINCT abrnr) FILTER (num_sendung > 0) AS active_accounts,
    coalesce(sum(num_sendung), 0)::BIGINT AS shipments,
    active_accounts / cohort_accounts AS retention
FROM grid LEFT JOIN activity USING (abrnr, jahr_monat)
GROUP BY 1, 2
