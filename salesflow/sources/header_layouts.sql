-- needs: validate_sheets
-- Per accepted file: its header and the position of each dimension (NULL when absent).
SELECT h.sheet_id, h.header,
       list_position(h.header, 'Customer Gender') AS p_gender,
       list_position(h.header, 'Customer Age') AS p_age,
       list_position(h.header, 'Product Category') AS p_category,
       list_position(h.header, 'Sub Category') AS p_sub_category,
       list_position(h.header, 'State') AS p_state,
       list_position(h.header, 'Country') AS p_country,
       list_position(h.header, 'Measure') AS p_measure
FROM (SELECT sheet_id, any_value(cells) AS header FROM sheet_lines WHERE line_no = 1 GROUP BY sheet_id) AS h
WHERE h.sheet_id IN (SELECT sheet_id FROM validate_sheets WHERE accepted)
