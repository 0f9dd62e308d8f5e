-- needs: staged_fact
-- Rows beyond the first for each business key, NULL equal to NULL.
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (
    SELECT count(*) AS n FROM staged_fact
    GROUP BY customer_gender, customer_age, product_category, sub_category, state, country, week_start_date
) AS k
