-- needs: sales_clean
-- Each country's margin gap to Germany by sub-category: product mix, price and cost.
WITH s AS (
    SELECT country, sub_category, sum(revenue) AS r, sum(cost) AS c, sum(quantity) AS q
    FROM sales_clean WHERE quantity > 0 AND country IS NOT NULL AND cost IS NOT NULL GROUP BY country, sub_category
), k AS (
    SELECT country, sub_category, r / sum(r) OVER (PARTITION BY country) AS w, r / q AS p, c / q AS u FROM s
), g AS (
    SELECT * FROM k WHERE country = 'Germany'
), pairs AS (
    SELECT DISTINCT c.country, l.sub_category
    FROM (SELECT DISTINCT country FROM k WHERE country <> 'Germany') AS c, (SELECT country, sub_category FROM k) AS l
    WHERE l.country IN (c.country, 'Germany') AND EXISTS (SELECT 1 FROM g)
)
SELECT pairs.country, pairs.sub_category,
       coalesce(k.w, 0) * 100 AS share_pct, coalesce(g.w, 0) * 100 AS germany_share_pct,
       CASE WHEN g.w IS NULL THEN k.w * (1 - k.u / k.p) ELSE (coalesce(k.w, 0) - g.w) * (1 - g.u / g.p) END * 100 AS mix_effect,
       coalesce(k.w * (g.u / g.p - g.u / k.p), 0) * 100 AS price_effect,
       coalesce(k.w * (g.u / k.p - k.u / k.p), 0) * 100 AS cost_effect
FROM pairs
LEFT JOIN k ON k.country = pairs.country AND k.sub_category = pairs.sub_category
LEFT JOIN g ON g.sub_category = pairs.sub_category
