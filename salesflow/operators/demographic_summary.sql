-- needs: sales_clean
-- Revenue by age band, gender, product category and sub-category.
SELECT age_band, customer_gender, product_category, sub_category,
       count(*) AS transaction_count,
       sum(revenue) AS total_revenue,
       sum(gross_profit) AS total_gross_profit,
       sum(quantity) AS total_quantity,
       round(sum(gross_profit) / NULLIF(sum(revenue), 0) * 100 * 100) / 100 + 0.0 AS margin_pct,
       round(avg(unit_price) * 100) / 100 + 0.0 AS avg_unit_price,
       round(sum(revenue) / NULLIF(sum(quantity), 0) * 100) / 100 + 0.0 AS revenue_per_unit
FROM sales_clean
GROUP BY age_band, customer_gender, product_category, sub_category
