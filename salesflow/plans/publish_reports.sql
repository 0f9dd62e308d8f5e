-- needs: sales_clean
-- The clean table as written by the publishing job.
SELECT * FROM sales_clean
