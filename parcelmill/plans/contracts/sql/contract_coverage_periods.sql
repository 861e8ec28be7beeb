WITH periods AS (
    SELECT DISTINCT * EXCLUDE (rv_name) FROM ${dated_contract_periods}
), gaps AS (
    SELECT
        *,
        first_date - 1 - max(last_date) OVER (
            PARTITION BY ab_nr ORDER BY rv_begin, rv_ende, rv_nr
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap
    FROM periods
), stretches AS (
    SELECT
        *,
        count(*) FILTER (gap > 0) OVER (PARTITION BY ab_nr ORDER BY rv_begin, rv_ende, rv_nr)
            AS stretch
    FROM gaps
)
SELECT
    ab_nr AS abrnr, min(rv_begin) AS covered_from, max(rv_ende) AS covered_to,
    count(DISTINCT rv_nr) AS contracts, (max(gap) FILTER (gap > 0))::INT AS gap_days
FROM stretches
GROUP BY ab_nr, stretch
