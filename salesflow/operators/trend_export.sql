-- needs: trend_fit, trend_summary
-- The trend model file as text: every fitted month, then the MODEL_SUMMARY row.
SELECT coalesce(year_month, '') AS year_month,
       coalesce(CAST(sale_year AS VARCHAR), '') AS sale_year,
       coalesce(CAST(sale_month AS VARCHAR), '') AS sale_month,
       coalesce(CAST(month_index AS VARCHAR), '') AS month_index,
       CASE WHEN monthly_revenue IS NULL THEN '' WHEN monthly_revenue = floor(monthly_revenue)
            THEN CAST(CAST(monthly_revenue AS BIGINT) AS VARCHAR) ELSE CAST(monthly_revenue AS VARCHAR) END
           AS monthly_revenue,
       CASE WHEN monthly_gross_profit IS NULL THEN '' WHEN monthly_gross_profit = floor(monthly_gross_profit)
            THEN CAST(CAST(monthly_gross_profit AS BIGINT) AS VARCHAR) ELSE CAST(monthly_gross_profit AS VARCHAR) END
           AS monthly_gross_profit,
       CASE WHEN mom_growth_pct IS NULL THEN '' WHEN mom_growth_pct = floor(mom_growth_pct)
            THEN CAST(CAST(mom_growth_pct AS BIGINT) AS VARCHAR) ELSE CAST(mom_growth_pct AS VARCHAR) END
           AS mom_growth_pct,
       CASE WHEN rolling_3mo_avg IS NULL THEN '' WHEN rolling_3mo_avg = floor(rolling_3mo_avg)
            THEN CAST(CAST(rolling_3mo_avg AS BIGINT) AS VARCHAR) ELSE CAST(rolling_3mo_avg AS VARCHAR) END
           AS rolling_3mo_avg,
       CASE WHEN predicted_revenue IS NULL THEN '' WHEN predicted_revenue = floor(predicted_revenue)
            THEN CAST(CAST(predicted_revenue AS BIGINT) AS VARCHAR) ELSE CAST(predicted_revenue AS VARCHAR) END
           AS predicted_revenue,
       CASE WHEN residual IS NULL THEN '' WHEN residual = floor(residual)
            THEN CAST(CAST(residual AS BIGINT) AS VARCHAR) ELSE CAST(residual AS VARCHAR) END AS residual,
       CASE WHEN residual_pct IS NULL THEN '' WHEN residual_pct = floor(residual_pct)
            THEN CAST(CAST(residual_pct AS BIGINT) AS VARCHAR) ELSE CAST(residual_pct AS VARCHAR) END AS residual_pct
FROM trend_fit
UNION ALL
SELECT 'MODEL_SUMMARY', '', '', '', '', '', '', '',
       printf('intercept=%.2f slope=%.2f', intercept, slope),
       printf('R2=%.4f MAE=%.2f pvalue=', r2, mae) || CASE WHEN p_value IS NULL THEN 'nan' ELSE printf('%.4f', p_value) END,
       'sig=' || significance
FROM trend_summary
