-- needs: sales_clean
-- Six months of revenue per country and sub-category by the better of two models; `held` months are left out of a fit.
WITH r AS (
    SELECT country, sub_category, year(week_start_date) * 12 + month(week_start_date) - 1 AS m, fsum(revenue) AS y
    FROM sales_clean WHERE country IS NOT NULL AND week_start_date IS NOT NULL GROUP BY ALL
), g AS (
    SELECT country, sub_category, unnest(range(least, (SELECT max(m) FROM r))) AS m
    FROM (SELECT country, sub_category, min(m) AS least FROM r GROUP BY ALL)
), v AS (
    SELECT *, y - lag(y) OVER w AS d, m >= 2015 * 12 + 7 AS after, max(m) OVER (PARTITION BY country, sub_category) AS e
    FROM (SELECT g.*, coalesce(r.y, 0) AS y FROM g LEFT JOIN r USING (country, sub_category, m))
    WINDOW w AS (PARTITION BY country, sub_category ORDER BY m)
), p AS (
    SELECT *, lag(d) OVER (PARTITION BY country, sub_category ORDER BY m) AS before FROM v
), f AS (
    SELECT country, sub_category, held, e, regr_slope(y, m) FILTER (after) AS b, regr_intercept(y, m) FILTER (after) AS a,
           coalesce(sum(d * before) / nullif(sum(before * before) FILTER (d IS NOT NULL), 0), 0) AS phi,
           arg_max(y, m) AS y, arg_max(d, m) AS d
    FROM p CROSS JOIN (VALUES (0), (3)) AS h(held)
    WHERE m <= e - held GROUP BY ALL HAVING count(*) FILTER (after) + held >= 5
), x AS (
    SELECT country, sub_category, held, e - held + k AS m, a + b * (e - held + k) AS line,
           y + d * list_sum(list_transform(range(1, k + 1), lambda i: pow(phi, i))) AS arima
    FROM f CROSS JOIN range(1, 7) AS s(k)
), t AS (
    SELECT country, sub_category, avg(abs(line - y)) AS break_mae, avg(abs(arima - y)) AS arima_mae
    FROM x JOIN v USING (country, sub_category, m) WHERE held = 3 GROUP BY ALL
)
SELECT country, sub_category, printf('%04d-%02d', m // 12, m % 12 + 1) AS year_month,
       CASE WHEN break_mae < arima_mae THEN 'break' ELSE 'arima' END AS model,
       CASE WHEN break_mae < arima_mae THEN line ELSE arima END AS forecast, break_mae, arima_mae
FROM x JOIN t USING (country, sub_category) WHERE held = 0
