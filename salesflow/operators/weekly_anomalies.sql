-- needs: sales_clean
-- Weeks whose revenue is over 3 times, or under a third of, the median of up to eight earlier weeks.
WITH weekly AS (
    SELECT country, state, sub_category, week_start_date,
           CAST(round(CAST(SUM(CAST(revenue AS DECIMAL(28,10))) AS DOUBLE) * 100) / 100 AS DECIMAL(28,2)) AS revenue
    FROM sales_clean
    WHERE week_start_date IS NOT NULL
    GROUP BY country, state, sub_category, week_start_date
), compared AS (
    -- Twice the median: the sum of the middle two values needs no third decimal place.
    SELECT *, count(*) OVER earlier AS weeks, list_sort(list(revenue) OVER earlier) AS before
    FROM weekly
    WINDOW earlier AS (PARTITION BY country, state, sub_category ORDER BY week_start_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
), medians AS (
    SELECT *, before[(weeks + 1) // 2] + before[weeks // 2 + 1] AS twice FROM compared WHERE weeks >= 4
)
SELECT country, state, sub_category, week_start_date,
       CAST(revenue AS DOUBLE) AS weekly_revenue,
       CAST(twice AS DOUBLE) / 2 AS trailing_median,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(twice AS DOUBLE) / 2, 0) AS ratio,
       CASE WHEN 2 * revenue > 3 * twice THEN 'high' ELSE 'low' END AS direction
FROM medians
WHERE 2 * revenue > 3 * twice OR 6 * revenue < twice
