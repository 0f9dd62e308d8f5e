-- needs: sales_clean
-- A monthly revenue trend line per sub-category, unrounded.
WITH m AS (
    SELECT sub_category, year_month, sum(revenue) AS monthly_revenue FROM sales_clean GROUP BY sub_category, year_month
), idx AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY sub_category ORDER BY year_month ASC NULLS LAST) AS DOUBLE) AS x
    FROM m
), s AS (
    SELECT *,
           CASE WHEN var_pop(x) OVER (PARTITION BY sub_category) > 0
                THEN covar_pop(monthly_revenue, x) OVER (PARTITION BY sub_category) / var_pop(x) OVER (PARTITION BY sub_category)
                ELSE 0.0 END AS slope
    FROM idx
), i AS (
    SELECT *, avg(monthly_revenue) OVER (PARTITION BY sub_category) - slope * avg(x) OVER (PARTITION BY sub_category)
                  AS intercept
    FROM s
), r AS (
    SELECT sub_category, CAST(count(*) AS INTEGER) AS n_months, any_value(slope) AS slope,
           any_value(intercept) AS intercept,
           sum((monthly_revenue - intercept - slope * x) * (monthly_revenue - intercept - slope * x)) AS sse,
           var_pop(monthly_revenue) * count(*) AS sst,
           avg(abs(monthly_revenue - intercept - slope * x)) AS mae
    FROM i GROUP BY sub_category
)
SELECT sub_category, n_months, slope, intercept, CASE WHEN sst = 0 THEN 1.0 ELSE 1 - sse / sst END AS r2, mae FROM r
