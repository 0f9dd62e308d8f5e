-- Staged, clean and excluded rows per staging batch.
WITH b AS (
    SELECT batch_id,
           count(*) AS staged_rows,
           CAST(count_if(state IS NOT NULL AND state NOT IN ('Chicago', 'Miami')
                         AND isfinite(revenue) AND revenue > 0
                         AND sub_category IN (SELECT sub_category FROM scope_subcategories)) AS BIGINT) AS clean_rows
    FROM weekly_segments
    GROUP BY batch_id
)
SELECT batch_id, staged_rows, clean_rows, staged_rows - clean_rows AS excluded_rows,
       round(CAST(staged_rows - clean_rows AS DOUBLE) / NULLIF(staged_rows, 0) * 100 * 100) / 100 + 0.0
           AS exclusion_rate_pct
FROM b
