-- needs: trend_line
-- Coefficients, R², MAE, slope standard error, two-sided t-test p-value and labels of the trend line.
-- The p-value uses the finite series for the Student t distribution with an integer number of
-- degrees of freedom (Abramowitz and Stegun 26.7.3 and 26.7.4).
WITH s AS (
    SELECT CAST(count(*) AS INTEGER) AS n_months,
           any_value(intercept) AS intercept,
           any_value(slope) AS slope,
           sum((monthly_revenue - pred) * (monthly_revenue - pred)) AS sse,
           var_pop(monthly_revenue) * count(*) AS sst,
           avg(abs(monthly_revenue - pred)) AS mae,
           var_pop(CAST(month_index AS DOUBLE)) * count(*) AS sxx
    FROM trend_line
), e AS (
    SELECT *,
           CASE WHEN sst = 0 THEN 1.0 ELSE 1 - sse / sst END AS r2,
           CASE WHEN n_months > 2 AND sxx > 0 THEN sqrt(sse / (n_months - 2) / sxx) END AS slope_se,
           n_months - 2 AS nu
    FROM s
), t AS (
    SELECT *, atan(abs(slope / NULLIF(slope_se, 0)) / sqrt(nu)) AS theta FROM e
), a AS (
    SELECT *,
           CASE
               WHEN theta IS NULL THEN NULL
               WHEN nu % 2 = 0 THEN sin(theta) * list_sum(list_transform(range(0, nu // 2), lambda k:
                   exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln((2 * j - 1) / (2 * j)))), 0))
                   * pow(cos(theta), 2 * k)))
               WHEN nu = 1 THEN 2 * theta / pi()
               ELSE 2 / pi() * (theta + sin(theta) * list_sum(list_transform(range(0, (nu - 1) // 2), lambda k:
                   exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln((2 * j) / (2 * j + 1)))), 0))
                   * pow(cos(theta), 2 * k + 1))))
           END AS central
    FROM t
)
SELECT n_months, intercept, slope, r2, mae, slope_se,
       1 - central AS p_value,
       CASE WHEN 1 - central < 0.05 THEN 'SIGNIFICANT (p < 0.05)' ELSE 'NOT significant (p >= 0.05)' END
           AS significance,
       CASE WHEN r2 > 0.7 THEN 'Strong fit (R² > 0.7)'
            WHEN r2 > 0.4 THEN 'Moderate fit (R² 0.4-0.7)'
            ELSE 'Weak fit (R² < 0.4)' END AS fit_label
FROM a
