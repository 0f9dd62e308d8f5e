-- needs: unpivot_weeks, parse_week_labels
-- One row per file and business key (NULL key parts kept) with the five measures summed.
SELECT u.sheet_id, customer_gender, customer_age, product_category, sub_category, state, country, l.week_start_date,
       sum(CASE WHEN measure = 'Revenue' THEN value END) AS revenue,
       sum(CASE WHEN measure = 'Cost' THEN value END) AS cost,
       sum(CASE WHEN measure = 'Quantity' THEN value END) AS quantity,
       sum(CASE WHEN measure = 'Unit Cost' THEN value END) AS unit_cost,
       sum(CASE WHEN measure = 'Unit Price' THEN value END) AS unit_price
FROM unpivot_weeks AS u
LEFT JOIN parse_week_labels AS l ON u.sheet_id = l.sheet_id AND u.week_raw = l.week_raw
GROUP BY u.sheet_id, customer_gender, customer_age, product_category, sub_category, state, country, l.week_start_date
