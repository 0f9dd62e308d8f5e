-- Clean revenue per month of sale and month of load, before and after each load.
WITH clean AS (
    SELECT strftime(week_start_date, '%Y-%m') AS year_month, strftime(loaded_at, '%Y-%m') AS load_month, revenue
    FROM weekly_segments
    WHERE state NOT IN ('Chicago', 'Miami') AND isfinite(revenue) AND revenue > 0
      AND sub_category IN (SELECT sub_category FROM scope_subcategories)
), added AS (
    SELECT year_month, load_month, count(*) AS rows_added, fsum(revenue) AS revenue_added
    FROM clean GROUP BY year_month, load_month
), published AS (
    SELECT *,
           sum(revenue_added) OVER (PARTITION BY year_month ORDER BY load_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS revenue_before,
           sum(revenue_added) OVER (PARTITION BY year_month ORDER BY load_month) AS revenue_after
    FROM added
)
SELECT year_month, load_month, rows_added, revenue_added, revenue_before, revenue_after,
       revenue_added / revenue_before * 100 AS change_pct
FROM published
