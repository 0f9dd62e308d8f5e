-- needs: sales_clean
-- Sub-category revenue ranking overall and within the product category.
SELECT sub_category, product_category,
       sum(revenue) AS total_revenue,
       sum(cost) AS total_cost,
       sum(gross_profit) AS total_gross_profit,
       sum(quantity) AS total_quantity,
       round(sum(gross_profit) / NULLIF(sum(revenue), 0) * 100 * 100) / 100 + 0.0 AS margin_pct,
       round(sum(revenue) / NULLIF(sum(quantity), 0) * 100) / 100 + 0.0 AS revenue_per_unit,
       CAST(RANK() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS INTEGER) AS revenue_rank_overall,
       CAST(RANK() OVER (PARTITION BY product_category ORDER BY sum(revenue) DESC NULLS LAST) AS INTEGER)
           AS revenue_rank_in_cat
FROM sales_clean
GROUP BY sub_category, product_category
