-- needs: header_layouts
-- One row per data line of an accepted file: dimension texts and a map of week label to cell.
SELECT l.sheet_id, l.line_no,
       l.cells[h.p_gender] AS customer_gender,
       l.cells[h.p_age] AS customer_age,
       l.cells[h.p_category] AS product_category,
       l.cells[h.p_sub_category] AS sub_category,
       l.cells[h.p_state] AS state,
       l.cells[h.p_country] AS country,
       l.cells[h.p_measure] AS measure,
       map_from_entries(
           list_transform(
               list_filter(
                   list_transform(h.header, lambda label, i: {'pos': i, 'key': label, 'value': l.cells[i]}),
                   lambda e: e.key IS NOT NULL AND e.value IS NOT NULL
                       AND NOT list_contains(['Customer Gender', 'Customer Age', 'Product Category', 'Sub Category',
                                              'State', 'Country', 'Measure'], e.key)
                       AND list_position(h.header, e.key) = e.pos),
               lambda e: {'key': e.key, 'value': e.value})) AS week_cells
FROM sheet_lines AS l JOIN header_layouts AS h ON l.sheet_id = h.sheet_id
WHERE l.line_no > 1
