-- needs: staged_fact
-- The staging table as written: the staged fact rows.
SELECT * FROM staged_fact
