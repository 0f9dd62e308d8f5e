-- needs: sales_clean
-- One row of headline figures of the clean table.
SELECT count(*) AS total_rows,
       round(sum(revenue) * 100) / 100 + 0.0 AS total_revenue,
       round(sum(gross_profit) * 100) / 100 + 0.0 AS total_gross_profit,
       round(sum(gross_profit) / NULLIF(sum(revenue), 0) * 100 * 100) / 100 + 0.0 AS overall_margin_pct,
       round(sum(quantity)) + 0.0 AS total_units,
       round(avg(unit_price) * 100) / 100 + 0.0 AS avg_unit_price,
       count(DISTINCT country) AS countries,
       count(DISTINCT state) AS states,
       count(DISTINCT sub_category) AS sub_categories
FROM sales_clean
