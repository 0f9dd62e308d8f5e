-- needs: sales_clean
-- Each state's share and rank of its country's revenue, with the cumulative share (ties together).
WITH g AS (
    SELECT country, state, sum(revenue) AS total_revenue FROM sales_clean GROUP BY country, state
)
SELECT country, state, total_revenue,
       round(total_revenue / NULLIF(sum(total_revenue) OVER (PARTITION BY country), 0) * 100 * 100) / 100 + 0.0
           AS pct_of_country_revenue,
       CAST(RANK() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS state_rank,
       round(sum(total_revenue) OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / NULLIF(sum(total_revenue) OVER (PARTITION BY country), 0) * 100 * 100) / 100 + 0.0
           AS cumulative_pct
FROM g
