-- needs: staged_fact
-- The staged fact rows after a CSV round trip: empty texts come back as NULL.
SELECT nullif(customer_gender, '') AS customer_gender, customer_age, nullif(product_category, '') AS product_category,
       nullif(sub_category, '') AS sub_category, nullif(state, '') AS state, nullif(country, '') AS country,
       week_start_date, cost, quantity, revenue, unit_cost, unit_price, sale_year, sale_quarter, sale_month,
       nullif(month_name, '') AS month_name, nullif(year_month, '') AS year_month, week_num, gross_profit, margin_pct,
       nullif(age_band, '') AS age_band, nullif(geo_flag, '') AS geo_flag, nullif(state_flag, '') AS state_flag
FROM staged_fact
