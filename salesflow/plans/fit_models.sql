-- needs: trend_fit
-- The trend fit rows written by the model job.
SELECT * FROM trend_fit
