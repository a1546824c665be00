-- uses: upload_providers, upload_cells
WITH headed AS (
    SELECT u.*, h.cells, (SELECT max(line_no) FROM upload_cells c WHERE c.upload_id = u.upload_id) AS last_line,
           [name FOR name IN [meter_column, label_column, clock_column, value_column]
               IF NOT list_contains(h.cells, name)] AS absent
    FROM upload_providers u
    LEFT JOIN provider_contracts USING (provider)
    LEFT JOIN upload_cells h ON h.upload_id = u.upload_id AND h.line_no = 0
)
SELECT upload_id, file_name, provider,
       CASE WHEN matches = 0 THEN 'unmatched' WHEN matches > 1 THEN 'ambiguous' WHEN cells IS NULL THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_column' ELSE 'ok' END AS status,
       if(status = 'missing_column', array_to_string(absent, ','), NULL) AS missing_columns,
       if(status = 'ok', last_line, NULL) AS data_rows
FROM headed
