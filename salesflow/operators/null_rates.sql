-- needs: staged_fact
-- Missing-value percentage of each measure, flagged above 5.
WITH a AS (
    SELECT avg(CASE WHEN revenue IS NULL THEN 1.0 ELSE 0.0 END) AS revenue,
           avg(CASE WHEN cost IS NULL THEN 1.0 ELSE 0.0 END) AS cost,
           avg(CASE WHEN quantity IS NULL THEN 1.0 ELSE 0.0 END) AS quantity,
           avg(CASE WHEN unit_price IS NULL THEN 1.0 ELSE 0.0 END) AS unit_price,
           avg(CASE WHEN unit_cost IS NULL THEN 1.0 ELSE 0.0 END) AS unit_cost
    FROM staged_fact
), r AS (
    SELECT 'revenue' AS column_name, revenue AS share FROM a
    UNION ALL SELECT 'cost', cost FROM a
    UNION ALL SELECT 'quantity', quantity FROM a
    UNION ALL SELECT 'unit_price', unit_price FROM a
    UNION ALL SELECT 'unit_cost', unit_cost FROM a
)
SELECT column_name,
       round_even(share * 100 * 100, 0) / 100 + 0.0 AS null_pct,
       round_even(share * 100 * 100, 0) / 100 + 0.0 > 5 AS high_null
FROM r
