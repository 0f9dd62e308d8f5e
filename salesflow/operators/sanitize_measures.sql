-- The weekly feed with NaN and infinite measures turned into NULL.
SELECT batch_id, customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
       CASE WHEN isfinite(cost) THEN cost END AS cost,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
       CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
       CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
       loaded_at
FROM weekly_segments
