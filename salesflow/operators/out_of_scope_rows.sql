-- needs: staged_fact
-- Staged rows whose known sub-category is not in scope.
SELECT * FROM staged_fact
WHERE sub_category IS NOT NULL
  AND sub_category NOT IN (SELECT sub_category FROM scope_subcategories)
