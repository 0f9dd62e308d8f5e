-- needs: sales_clean
-- Country-by-category margin matrix.
SELECT country,
       round(sum(gross_profit) FILTER (WHERE product_category = 'Accessories')
             / NULLIF(sum(revenue) FILTER (WHERE product_category = 'Accessories'), 0) * 100 * 100) / 100 + 0.0
           AS accessories_margin_pct,
       round(sum(gross_profit) FILTER (WHERE product_category = 'Bikes')
             / NULLIF(sum(revenue) FILTER (WHERE product_category = 'Bikes'), 0) * 100 * 100) / 100 + 0.0
           AS bikes_margin_pct,
       round(sum(gross_profit) FILTER (WHERE product_category = 'Clothing')
             / NULLIF(sum(revenue) FILTER (WHERE product_category = 'Clothing'), 0) * 100 * 100) / 100 + 0.0
           AS clothing_margin_pct
FROM sales_clean
GROUP BY country
