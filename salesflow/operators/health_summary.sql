-- needs: staged_fact
-- One-row health audit of the staged fact table.
WITH s AS (
    SELECT count(*) AS total_rows,
           coalesce(sum(revenue), 0.0) AS total_revenue,
           coalesce(sum(gross_profit), 0.0) AS total_gross_profit,
           CAST(count_if(margin_pct IS NULL) AS BIGINT) AS null_margin_rows,
           CAST(count_if(geo_flag <> 'Clean') AS BIGINT) AS geo_issue_rows,
           CAST(count_if(state_flag = 'No State') AS BIGINT) AS null_state_rows,
           CAST(count_if(revenue = 0) AS BIGINT) AS zero_revenue_rows,
           min(week_start_date) AS min_week,
           max(week_start_date) AS max_week,
           min(customer_age) AS min_age,
           max(customer_age) AS max_age,
           coalesce(list(DISTINCT country ORDER BY country) FILTER (WHERE country IS NOT NULL), []) AS countries,
           coalesce(list(DISTINCT product_category ORDER BY product_category)
                    FILTER (WHERE product_category IS NOT NULL), []) AS product_categories,
           count(DISTINCT sub_category) AS sub_category_count
    FROM staged_fact
)
SELECT total_rows, CAST(23 AS INTEGER) AS total_columns, total_revenue, total_gross_profit,
       CASE WHEN total_revenue > 0 THEN total_gross_profit / total_revenue * 100 ELSE 0.0 END AS overall_margin_pct,
       null_margin_rows, geo_issue_rows, null_state_rows, zero_revenue_rows,
       min_week, max_week, min_age, max_age, countries, product_categories, sub_category_count
FROM s
