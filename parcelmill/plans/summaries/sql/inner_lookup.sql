SELECT *
FROM (SELECT abr AS abrnr, sum(absatz)::BIGINT AS absatz FROM cost_drivers GROUP BY abr) units
JOIN ${distinct_rows} calculations USING (abrnr)
