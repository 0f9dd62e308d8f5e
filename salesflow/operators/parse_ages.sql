-- needs: pivot_measures
-- Every distinct age text of the pivoted rows read as a whole number, or NULL.
WITH t AS (
    SELECT age_text, trim(age_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT DISTINCT customer_age AS age_text FROM pivot_measures) AS d
), v AS (
    SELECT age_text,
           CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trimmed AS DOUBLE) END AS x
    FROM t
)
SELECT age_text,
       CASE WHEN x = floor(x) AND x >= -2147483648 AND x <= 2147483647 THEN CAST(x AS INTEGER) END AS customer_age
FROM v
