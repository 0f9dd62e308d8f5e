-- needs: staged_fact, sales_clean
-- Staged, clean and excluded row counts with the exclusion rate.
WITH c AS (
    SELECT (SELECT count(*) FROM staged_fact) AS staged, (SELECT count(*) FROM sales_clean) AS clean
)
SELECT 'stg_sales_raw' AS table_name, staged AS row_count, CAST(NULL AS DOUBLE) AS exclusion_rate_pct FROM c
UNION ALL
SELECT 'sales_clean', clean, NULL FROM c
UNION ALL
SELECT 'excluded_rows', staged - clean,
       round(CAST(staged - clean AS DOUBLE) / NULLIF(staged, 0) * 100 * 100) / 100 + 0.0
FROM c
