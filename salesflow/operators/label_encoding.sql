-- needs: demographic_summary
-- Ordinal codes of the demographic model's categorical inputs: code-point order, NULL last.
WITH r AS (
    SELECT * FROM demographic_summary WHERE total_revenue IS NOT NULL AND total_quantity IS NOT NULL
), p AS (
    SELECT DISTINCT 'age_band' AS feature, age_band AS value FROM r
    UNION SELECT DISTINCT 'customer_gender', customer_gender FROM r
    UNION SELECT DISTINCT 'product_category', product_category FROM r
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS code
FROM p
