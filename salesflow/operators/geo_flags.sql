-- Geography flags of every distinct state value.
SELECT state,
       CASE WHEN state IN ('Chicago', 'Miami') THEN 'City Filed as State' ELSE 'Clean' END AS geo_flag,
       CASE WHEN state IS NULL THEN 'No State' ELSE 'Has State' END AS state_flag
FROM (SELECT DISTINCT state FROM weekly_segments) AS s
