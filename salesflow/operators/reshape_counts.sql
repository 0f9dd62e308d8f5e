-- needs: validate_sheets, header_layouts, unpivot_weeks, parse_week_labels, pivot_measures
-- Per accepted file: week cells read, kept, dropped and undated, and pivoted rows out.
WITH lines AS (
    SELECT sheet_id, count(*) AS data_lines FROM sheet_lines WHERE line_no > 1 GROUP BY sheet_id
), widths AS (
    SELECT sheet_id,
           len(list_filter(header, lambda c: c IS NULL OR NOT list_contains(
               ['Customer Gender', 'Customer Age', 'Product Category', 'Sub Category', 'State', 'Country', 'Measure'],
               c))) AS week_positions
    FROM header_layouts
), kept AS (
    SELECT u.sheet_id, count(*) AS cells_kept, count(*) FILTER (WHERE l.week_start_date IS NULL) AS bad_dates
    FROM unpivot_weeks AS u
    LEFT JOIN parse_week_labels AS l ON u.sheet_id = l.sheet_id AND u.week_raw = l.week_raw
    GROUP BY u.sheet_id
), pivoted AS (
    SELECT sheet_id, count(*) AS rows_out FROM pivot_measures GROUP BY sheet_id
), j AS (
    SELECT v.sheet_id,
           CAST(coalesce(lines.data_lines, 0) * coalesce(widths.week_positions, 0) AS BIGINT) AS cells_in,
           CAST(coalesce(kept.cells_kept, 0) AS BIGINT) AS cells_kept,
           CAST(coalesce(kept.bad_dates, 0) AS BIGINT) AS bad_dates,
           CAST(coalesce(pivoted.rows_out, 0) AS BIGINT) AS rows_out
    FROM validate_sheets AS v
    LEFT JOIN lines ON v.sheet_id = lines.sheet_id
    LEFT JOIN widths ON v.sheet_id = widths.sheet_id
    LEFT JOIN kept ON v.sheet_id = kept.sheet_id
    LEFT JOIN pivoted ON v.sheet_id = pivoted.sheet_id
    WHERE v.accepted
)
SELECT sheet_id, cells_in, cells_kept, cells_in - cells_kept AS cells_dropped, bad_dates, rows_out FROM j
