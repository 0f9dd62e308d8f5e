-- needs: validate_sheets, reshape_revenue_check
-- Accepted files whose header and lines, in any order, equal those of a file received earlier.
WITH body AS (
    SELECT l.sheet_id, string_agg(CAST(l.cells AS VARCHAR), chr(10) ORDER BY CAST(l.cells AS VARCHAR)) AS all_lines,
           count(*) AS data_lines
    FROM sheet_lines AS l WHERE l.line_no > 1 GROUP BY l.sheet_id
), files AS (
    SELECT s.sheet_id, coalesce(b.data_lines, 0) AS data_lines,
           first_value(s.sheet_id) OVER (PARTITION BY h.cells, b.all_lines ORDER BY s.received_at, s.sheet_id) AS original
    FROM sheets AS s
    JOIN validate_sheets AS v ON v.sheet_id = s.sheet_id AND v.accepted
    JOIN sheet_lines AS h ON h.sheet_id = s.sheet_id AND h.line_no = 1
    LEFT JOIN body AS b ON b.sheet_id = s.sheet_id
)
SELECT f.sheet_id, f.original AS original_sheet_id, f.data_lines, r.revenue_pivoted AS revenue_repeated
FROM files AS f JOIN reshape_revenue_check AS r ON r.sheet_id = f.sheet_id
WHERE f.sheet_id <> f.original
