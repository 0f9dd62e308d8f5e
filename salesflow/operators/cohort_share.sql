-- needs: sales_clean
-- Revenue per age band and gender, and each gender's share of its band.
WITH g AS (
    SELECT age_band, customer_gender, sum(revenue) AS total_revenue
    FROM sales_clean GROUP BY age_band, customer_gender
)
SELECT age_band, customer_gender, total_revenue,
       sum(total_revenue) OVER (PARTITION BY age_band) AS band_revenue,
       round(total_revenue / NULLIF(sum(total_revenue) OVER (PARTITION BY age_band), 0) * 100 * 100) / 100 + 0.0
           AS pct_of_band_revenue
FROM g
