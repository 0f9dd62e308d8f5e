-- Staged fact table: the weekly feed with non-finite measures scrubbed and the derived columns added.
SELECT
    customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
    cost, quantity, revenue, unit_cost, unit_price,
    CAST(year(week_start_date) AS INTEGER) AS sale_year,
    CAST(quarter(week_start_date) AS INTEGER) AS sale_quarter,
    CAST(month(week_start_date) AS INTEGER) AS sale_month,
    strftime(week_start_date, '%B') AS month_name,
    strftime(week_start_date, '%Y-%m') AS year_month,
    CAST(weekofyear(week_start_date) AS INTEGER) AS week_num,
    revenue - cost AS gross_profit,
    round_even((revenue - cost) / NULLIF(revenue, 0) * 100 * 100, 0) / 100 + 0.0 AS margin_pct,
    CASE
        WHEN customer_age > 0 AND customer_age <= 24 THEN '17-24'
        WHEN customer_age > 24 AND customer_age <= 34 THEN '25-34'
        WHEN customer_age > 34 AND customer_age <= 44 THEN '35-44'
        WHEN customer_age > 44 AND customer_age <= 54 THEN '45-54'
        WHEN customer_age > 54 AND customer_age <= 64 THEN '55-64'
        WHEN customer_age > 64 AND customer_age <= 120 THEN '65+'
    END AS age_band,
    CASE WHEN state IN ('Chicago', 'Miami') THEN 'City Filed as State' ELSE 'Clean' END AS geo_flag,
    CASE WHEN state IS NULL THEN 'No State' ELSE 'Has State' END AS state_flag
FROM (
    SELECT
        customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
        CASE WHEN isfinite(cost) THEN cost END AS cost,
        CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
        CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
    FROM weekly_segments
) AS scrubbed
