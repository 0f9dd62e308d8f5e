-- needs: staged_fact
-- Written forms of labels that stand in several forms.
WITH texts AS (
    SELECT 'customer_gender' AS column_name, customer_gender AS written, revenue FROM staged_fact
    UNION ALL SELECT 'product_category', product_category, revenue FROM staged_fact
    UNION ALL SELECT 'sub_category', sub_category, revenue FROM staged_fact
    UNION ALL SELECT 'state', state, revenue FROM staged_fact
    UNION ALL SELECT 'country', country, revenue FROM staged_fact
), forms AS (
    SELECT column_name, written, count(*) AS row_count, fsum(revenue) AS total_revenue,
           lower(trim(nfc_normalize(written), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS label
    FROM texts WHERE written IS NOT NULL GROUP BY column_name, written
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, label) AS n,
           first_value(written) OVER (PARTITION BY column_name, label ORDER BY row_count DESC, written) AS commonest
    FROM forms
)
SELECT column_name, written, row_count, total_revenue, commonest FROM marked WHERE n > 1
