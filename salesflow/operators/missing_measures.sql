-- needs: validate_sheets, unpivot_weeks
-- Per accepted file, the expected measures that never appear among its numeric cells.
SELECT v.sheet_id, m.measure
FROM validate_sheets AS v
CROSS JOIN (VALUES ('Revenue'), ('Cost'), ('Quantity'), ('Unit Cost'), ('Unit Price')) AS m(measure)
WHERE v.accepted
  AND NOT EXISTS (SELECT 1 FROM unpivot_weeks AS u WHERE u.sheet_id = v.sheet_id AND u.measure = m.measure)
