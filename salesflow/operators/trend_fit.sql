-- needs: trend_line
-- Fitted value, residual and residual percentage of every month.
SELECT year_month, sale_year, sale_month, month_index, monthly_revenue, monthly_gross_profit, mom_growth_pct,
       rolling_3mo_avg,
       round_even(pred * 100, 0) / 100 + 0.0 AS predicted_revenue,
       round_even((monthly_revenue - pred) * 100, 0) / 100 + 0.0 AS residual,
       round_even((round_even((monthly_revenue - pred) * 100, 0) / 100 + 0.0) / NULLIF(monthly_revenue, 0) * 100 * 100, 0)
           / 100 + 0.0 AS residual_pct
FROM trend_line
