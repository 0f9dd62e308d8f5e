-- needs: ingest_sheets
-- The monthly trend over the clean table built from the ingested export rows.
WITH clean AS (
    SELECT * FROM ingest_sheets
    WHERE state_flag = 'Has State' AND geo_flag = 'Clean' AND revenue > 0
      AND sub_category IN (SELECT sub_category FROM scope_subcategories)
), monthly AS (
    SELECT year_month, sale_year, sale_quarter, sale_month, month_name,
           CAST(sum(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS monthly_revenue, CAST(sum(CAST(gross_profit AS DECIMAL(38,10))) AS DOUBLE) AS monthly_gross_profit, CAST(sum(CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS monthly_quantity
    FROM clean
    GROUP BY year_month, sale_year, sale_quarter, sale_month, month_name
), lagged AS (
    SELECT *,
           LAG(monthly_revenue) OVER (ORDER BY year_month ASC NULLS LAST) AS prev1,
           LAG(monthly_revenue, 12) OVER (ORDER BY year_month ASC NULLS LAST) AS prev12,
           AVG(monthly_revenue) OVER (ORDER BY year_month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
               AS rolling
    FROM monthly
)
SELECT year_month, sale_year, sale_quarter, sale_month, month_name,
       monthly_revenue, monthly_gross_profit, monthly_quantity,
       round(monthly_gross_profit / NULLIF(monthly_revenue, 0) * 100 * 100) / 100 + 0.0 AS margin_pct,
       prev1 AS prior_month_revenue,
       round((monthly_revenue - prev1) / NULLIF(prev1, 0) * 100 * 100) / 100 + 0.0 AS mom_growth_pct,
       round((monthly_revenue - prev12) / NULLIF(prev12, 0) * 100 * 100) / 100 + 0.0 AS yoy_growth_pct,
       round(rolling * 100) / 100 + 0.0 AS rolling_3mo_avg
FROM lagged
