-- needs: trend_line
-- Chart series in thousands with the residual's direction.
SELECT year_month, month_index,
       monthly_revenue / 1000 AS actual_k,
       pred / 1000 AS fitted_k,
       rolling_3mo_avg / 1000 AS rolling_k,
       avg(monthly_revenue) OVER () / 1000 AS mean_k,
       (monthly_revenue - pred) / 1000 AS residual_k,
       CASE WHEN monthly_revenue - pred >= 0 THEN 'under_prediction' ELSE 'over_prediction' END AS residual_direction
FROM trend_line
