-- needs: sales_clean
-- Revenue by country and sub-category with each sub-category's share of its country.
WITH g AS (
    SELECT country, product_category, sub_category,
           count(*) AS transaction_count,
           sum(revenue) AS total_revenue,
           sum(gross_profit) AS total_gross_profit,
           sum(quantity) AS total_quantity,
           round(sum(gross_profit) / NULLIF(sum(revenue), 0) * 100 * 100) / 100 + 0.0 AS margin_pct,
           round(sum(revenue) / NULLIF(sum(quantity), 0) * 100) / 100 + 0.0 AS revenue_per_unit,
           round(sum(revenue) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100) / 100 + 0.0 AS avg_transaction_value
    FROM sales_clean
    GROUP BY country, product_category, sub_category
)
SELECT *,
       round(total_revenue / NULLIF(sum(total_revenue) OVER (PARTITION BY country), 0) * 100 * 100) / 100 + 0.0
           AS pct_of_country_revenue
FROM g
