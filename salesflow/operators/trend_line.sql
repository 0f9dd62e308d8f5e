-- needs: monthly_trend
-- The monthly trend numbered 1..n (NULL month last) with its least-squares line and unrounded prediction.
WITH idx AS (
    SELECT *, CAST(row_number() OVER (ORDER BY year_month ASC NULLS LAST) AS INTEGER) AS month_index
    FROM monthly_trend
), s AS (
    SELECT *,
           CASE WHEN var_pop(CAST(month_index AS DOUBLE)) OVER () > 0
                THEN covar_pop(monthly_revenue, CAST(month_index AS DOUBLE)) OVER ()
                     / var_pop(CAST(month_index AS DOUBLE)) OVER ()
                ELSE 0.0 END AS slope
    FROM idx
), i AS (
    SELECT *, avg(monthly_revenue) OVER () - slope * avg(CAST(month_index AS DOUBLE)) OVER () AS intercept FROM s
)
SELECT *, intercept + slope * month_index AS pred FROM i
