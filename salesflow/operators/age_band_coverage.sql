-- needs: staged_fact
-- Staged rows per age band, the NULL band included.
SELECT age_band, count(*) AS row_count FROM staged_fact GROUP BY age_band
