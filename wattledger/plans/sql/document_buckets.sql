-- uses: document_objects
SELECT document_id AS tariff_id, e.key AS tou, e.value ->> '$' AS period_text
FROM document_objects, json_each(doc -> '$.tou_periods_sast') e
