-- needs: staged_fact
-- Clean table: staged rows with a state, clean geography, positive revenue and an in-scope sub-category.
SELECT s.*
FROM staged_fact AS s
WHERE s.state_flag = 'Has State'
  AND s.geo_flag = 'Clean'
  AND s.revenue > 0
  AND s.sub_category IN (SELECT sub_category FROM scope_subcategories)
