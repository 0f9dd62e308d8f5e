-- needs: ingest_sheets, staged_fact
-- Summaries of the exports and of the feed, matched null-safe.
WITH a AS (
    SELECT country, state, sub_category, year_month, count(*) AS n, coalesce(fsum(revenue), 0) AS r FROM ingest_sheets GROUP BY ALL
), b AS (
    SELECT country, state, sub_category, year_month, count(*) AS n, coalesce(fsum(revenue), 0) AS r FROM staged_fact GROUP BY ALL
)
SELECT CASE WHEN a.n IS NULL THEN b.country ELSE a.country END AS country,
       CASE WHEN a.n IS NULL THEN b.state ELSE a.state END AS state,
       CASE WHEN a.n IS NULL THEN b.sub_category ELSE a.sub_category END AS sub_category,
       CASE WHEN a.n IS NULL THEN b.year_month ELSE a.year_month END AS year_month,
       coalesce(a.n, 0) AS export_rows, coalesce(b.n, 0) AS feed_rows,
       coalesce(a.r, 0) AS export_revenue, coalesce(b.r, 0) AS feed_revenue,
       round((coalesce(b.r, 0) - coalesce(a.r, 0)) * 100) / 100 + 0.0 AS revenue_difference,
       CASE WHEN a.n IS NULL THEN 'feed' WHEN b.n IS NULL THEN 'exports' ELSE 'both' END AS found_in
FROM a FULL JOIN b
  ON a.country IS NOT DISTINCT FROM b.country AND a.state IS NOT DISTINCT FROM b.state
 AND a.sub_category IS NOT DISTINCT FROM b.sub_category AND a.year_month IS NOT DISTINCT FROM b.year_month
