-- needs: sales_clean, monthly_trend
-- One least-squares line through all months against one for each side of August 2015.
WITH m AS (
    SELECT row_number() OVER (ORDER BY year_month) AS x, monthly_revenue AS y, year_month >= '2015-08' AS after
    FROM monthly_trend WHERE year_month IS NOT NULL
), one AS (
    SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, count(*) AS n, var_pop(y) * count(*) AS sst FROM m
), two AS (
    SELECT after, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, count(*) AS n FROM m GROUP BY after
), e AS (
    SELECT m.x, m.y - one.a - one.b * m.x AS e1, m.y - two.a - two.b * m.x AS e2
    FROM m JOIN one ON true JOIN two ON two.after = m.after
), d AS (
    SELECT *, e1 - lag(e1) OVER (ORDER BY x) AS step FROM e
), t AS (
    SELECT sum(e1 * e1) AS s, sum(e2 * e2) AS t, sum(step * step) AS steps FROM d
), f AS (
    SELECT *, ((s - t) / 2) / (t / (n - 4)) AS chow FROM t JOIN one ON true
)
SELECT (SELECT n FROM two WHERE NOT after) AS months_before, (SELECT n FROM two WHERE after) AS months_after,
       (SELECT b FROM two WHERE NOT after) AS slope_before, (SELECT b FROM two WHERE after) AS slope_after,
       chow AS chow_f, pow(1 + 2 * chow / (n - 4), -(n - 4) / 2.0) AS p_value,
       1 - (s / (n - 2)) / (sst / (n - 1)) AS adjusted_r2, 1 - (t / (n - 4)) / (sst / (n - 1)) AS adjusted_r2_split,
       steps / s AS durbin_watson
FROM f
