-- needs: validate_sheets, unpivot_weeks, pivot_measures
-- Per accepted file: finite revenue in the cells, in the pivoted rows, and the difference (compensated sums).
WITH c AS (
    SELECT sheet_id, fsum(value) AS revenue_cells FROM unpivot_weeks
    WHERE measure = 'Revenue' AND isfinite(value) GROUP BY sheet_id
), p AS (
    SELECT sheet_id, fsum(revenue) AS revenue_pivoted FROM pivot_measures WHERE isfinite(revenue) GROUP BY sheet_id
)
SELECT v.sheet_id,
       coalesce(c.revenue_cells, 0.0) AS revenue_cells,
       coalesce(p.revenue_pivoted, 0.0) AS revenue_pivoted,
       coalesce(c.revenue_cells, 0.0) - coalesce(p.revenue_pivoted, 0.0) AS revenue_dropped
FROM validate_sheets AS v
LEFT JOIN c ON v.sheet_id = c.sheet_id
LEFT JOIN p ON v.sheet_id = p.sheet_id
WHERE v.accepted
