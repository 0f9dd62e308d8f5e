-- Gross profit and margin of every feed row after the scrub of revenue and cost.
SELECT batch_id, customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
       revenue, cost,
       revenue - cost AS gross_profit,
       round_even((revenue - cost) / NULLIF(revenue, 0) * 100 * 100, 0) / 100 + 0.0 AS margin_pct
FROM (
    SELECT batch_id, customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
           CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
           CASE WHEN isfinite(cost) THEN cost END AS cost
    FROM weekly_segments
) AS scrubbed
