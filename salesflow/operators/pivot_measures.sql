-- needs: pivot_keep_null_keys
-- One row per file and business key with the five measures summed; keys with a NULL part are dropped.
SELECT * FROM pivot_keep_null_keys
WHERE customer_gender IS NOT NULL AND customer_age IS NOT NULL AND product_category IS NOT NULL
  AND sub_category IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND week_start_date IS NOT NULL
