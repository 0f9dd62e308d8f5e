-- needs: staged_fact
-- Business keys held by two or more staged rows.
SELECT customer_gender, customer_age, product_category, sub_category, state, country, week_start_date,
       count(*) AS row_count, count(DISTINCT revenue) AS distinct_revenues
FROM staged_fact
GROUP BY customer_gender, customer_age, product_category, sub_category, state, country, week_start_date
HAVING count(*) >= 2
