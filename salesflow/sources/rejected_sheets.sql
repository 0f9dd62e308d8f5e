-- needs: validate_sheets
-- Files that cannot be ingested, with the reason.
SELECT v.sheet_id, s.file_name, s.received_at,
       CASE WHEN v.reader = 'rejected' THEN 'unknown file type'
            ELSE 'missing columns: ' || array_to_string(v.missing_columns, ', ') END AS reason
FROM validate_sheets AS v JOIN sheets AS s ON v.sheet_id = s.sheet_id
WHERE NOT v.accepted
