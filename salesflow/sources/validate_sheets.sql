-- Reader, missing dimension columns and acceptance of every export file.
WITH h AS (
    SELECT sheet_id, any_value(cells) AS header FROM sheet_lines WHERE line_no = 1 GROUP BY sheet_id
), s AS (
    SELECT sheets.sheet_id,
           lower(regexp_extract(string_split(file_name, '/')[-1], '(?s)^.+(\.[^.]*)$', 1)) AS suffix,
           h.header
    FROM sheets LEFT JOIN h ON sheets.sheet_id = h.sheet_id
), r AS (
    SELECT sheet_id,
           CASE WHEN suffix IN ('.csv', '') THEN 'csv'
                WHEN suffix IN ('.xlsx', '.xls') THEN 'excel'
                ELSE 'rejected' END AS reader,
           list_filter(['Customer Gender', 'Customer Age', 'Product Category', 'Sub Category', 'State',
                        'Country', 'Measure'],
                       lambda n: NOT coalesce(list_contains(header, n), false)) AS missing_columns
    FROM s
)
SELECT sheet_id, reader, missing_columns, reader <> 'rejected' AND len(missing_columns) = 0 AS accepted
FROM r
