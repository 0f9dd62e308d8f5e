-- needs: staged_fact
-- Rows the clean table drops that no audit rule lists, by the first cause that applies.
WITH m AS (
    SELECT *,
           sub_category IN (SELECT sub_category FROM scope_subcategories) AS in_scope
    FROM staged_fact
), f AS (
    SELECT *,
           NOT (state_flag = 'Has State' AND geo_flag = 'Clean' AND coalesce(revenue > 0, false)
                AND coalesce(in_scope, false))
           AND NOT (state_flag = 'No State' OR geo_flag = 'City Filed as State' OR coalesce(revenue = 0, false)
                    OR (sub_category IS NOT NULL AND NOT coalesce(in_scope, false))) AS missed
    FROM m
), s AS (
    SELECT CAST(count_if(missed AND revenue < 0) AS BIGINT) AS n0,
           CAST(count_if(missed AND revenue IS NULL) AS BIGINT) AS n1,
           CAST(count_if(missed AND revenue >= 0 AND sub_category IS NULL) AS BIGINT) AS n2,
           sum(CASE WHEN missed AND revenue < 0 THEN revenue END) AS r0,
           sum(CASE WHEN missed AND revenue IS NULL THEN revenue END) AS r1,
           sum(CASE WHEN missed AND revenue >= 0 AND sub_category IS NULL THEN revenue END) AS r2,
           CAST(count_if(missed) AS BIGINT) AS total
    FROM f
)
SELECT 'negative revenue' AS cause, n0 AS row_count, round(r0 * 100) / 100 + 0.0 AS revenue, total AS unaudited_rows FROM s
UNION ALL SELECT 'missing revenue', n1, round(r1 * 100) / 100 + 0.0, total FROM s
UNION ALL SELECT 'missing sub-category', n2, round(r2 * 100) / 100 + 0.0, total FROM s
