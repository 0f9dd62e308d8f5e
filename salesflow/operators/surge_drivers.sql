-- needs: sales_clean
-- Mean monthly revenue before and from August 2015 for every slice of five attributes.
WITH c AS (
    SELECT * FROM sales_clean WHERE year_month IS NOT NULL
), n AS (
    SELECT nullif(count(DISTINCT year_month) FILTER (year_month < '2015-08'), 0) AS months_before,
           nullif(count(DISTINCT year_month) FILTER (year_month >= '2015-08'), 0) AS months_after
    FROM c
), s AS (
    SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                     CASE WHEN grouping(sub_category) = 0 THEN 'sub_category' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                     CASE WHEN grouping(customer_gender) = 0 THEN 'customer_gender' END) AS fixed_by,
           country, state, sub_category, age_band, customer_gender,
           coalesce(fsum(revenue) FILTER (year_month < '2015-08'), 0) AS before,
           coalesce(fsum(revenue) FILTER (year_month >= '2015-08'), 0) AS after
    FROM c GROUP BY CUBE (country, state, sub_category, age_band, customer_gender)
    HAVING count(*) > 0
), r AS (
    SELECT s.* EXCLUDE (before, after), before / months_before AS revenue_before, after / months_after AS revenue_after,
           after / months_after - before / months_before AS jump
    FROM s CROSS JOIN n
)
SELECT *, jump / nullif((SELECT jump FROM r WHERE fixed_by = ''), 0) * 100 AS jump_share_pct
FROM r
