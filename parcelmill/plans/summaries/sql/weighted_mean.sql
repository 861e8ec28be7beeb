SELECT
    abr AS abrnr,
    sum(absatz * volumen)::DOUBLE / nullif(sum(absatz) FILTER (volumen IS NOT NULL), 0) AS raummass
FROM cost_drivers
GROUP BY abr
