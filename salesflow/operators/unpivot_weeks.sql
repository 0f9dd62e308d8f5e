-- needs: promote_header
-- One row per numeric week cell of the accepted files.
WITH cells AS (
    SELECT sheet_id, line_no, customer_gender, customer_age, product_category, sub_category, state, country,
           measure, e.key AS week_raw, trim(e.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM (SELECT *, unnest(map_entries(week_cells)) AS e FROM promote_header) AS x
)
SELECT sheet_id, line_no, customer_gender, customer_age, product_category, sub_category, state, country, measure,
       week_raw, value
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t AS DOUBLE)
                WHEN regexp_full_match(t, '(?i)[+-]?(inf|infinity)') THEN
                    CASE WHEN t LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
           END AS value
    FROM cells
) AS parsed
WHERE value IS NOT NULL
