-- Band of every distinct customer age, closed on the right; out of range or NULL gives NULL.
SELECT customer_age,
       CASE
           WHEN customer_age > 0 AND customer_age <= 24 THEN '17-24'
           WHEN customer_age > 24 AND customer_age <= 34 THEN '25-34'
           WHEN customer_age > 34 AND customer_age <= 44 THEN '35-44'
           WHEN customer_age > 44 AND customer_age <= 54 THEN '45-54'
           WHEN customer_age > 54 AND customer_age <= 64 THEN '55-64'
           WHEN customer_age > 64 AND customer_age <= 120 THEN '65+'
       END AS age_band
FROM (SELECT DISTINCT customer_age FROM weekly_segments) AS a
