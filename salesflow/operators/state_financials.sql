-- needs: sales_clean
-- Financials per state, sub-category and month.
SELECT state, country, product_category, sub_category, sale_year, sale_quarter, sale_month, month_name, year_month,
       sum(revenue) AS total_revenue,
       sum(cost) AS total_cost,
       sum(gross_profit) AS total_gross_profit,
       sum(quantity) AS total_quantity,
       round(sum(gross_profit) / NULLIF(sum(revenue), 0) * 100 * 100) / 100 + 0.0 AS margin_pct,
       round(avg(unit_price) * 100) / 100 + 0.0 AS avg_unit_price,
       round(avg(unit_cost) * 100) / 100 + 0.0 AS avg_unit_cost
FROM sales_clean
GROUP BY state, country, product_category, sub_category, sale_year, sale_quarter, sale_month, month_name, year_month
