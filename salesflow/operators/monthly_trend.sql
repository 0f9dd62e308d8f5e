-- needs: sales_clean
-- Monthly trend: exact sums per month, margin, prior month, growth and a three-row rolling mean.
-- Doubles are added exactly, in units of 2^-60.
WITH monthly AS (
    SELECT year_month, sale_year, sale_quarter, sale_month, month_name,
           CAST(CAST(sum(CAST(floor(revenue) AS HUGEINT) * 1152921504606846976
                              + CAST((revenue - floor(revenue)) * 1152921504606846976 AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1152921504606846976 AS monthly_revenue,
           CAST(CAST(sum(CAST(floor(gross_profit) AS HUGEINT) * 1152921504606846976
                              + CAST((gross_profit - floor(gross_profit)) * 1152921504606846976 AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1152921504606846976 AS monthly_gross_profit,
           CAST(CAST(sum(CAST(floor(quantity) AS HUGEINT) * 1152921504606846976
                              + CAST((quantity - floor(quantity)) * 1152921504606846976 AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1152921504606846976 AS monthly_quantity
    FROM sales_clean
    GROUP BY year_month, sale_year, sale_quarter, sale_month, month_name
), lagged AS (
    SELECT *,
           LAG(monthly_revenue) OVER (ORDER BY year_month ASC NULLS LAST) AS prev1,
           LAG(monthly_revenue, 12) OVER (ORDER BY year_month ASC NULLS LAST) AS prev12,
           AVG(monthly_revenue) OVER (ORDER BY year_month ASC NULLS LAST
                                      ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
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
