-- uses: upload_manifest, normalize_uploads
WITH counted AS (
    SELECT upload_id, u.file_name, received_at
    FROM raw_uploads u
    JOIN upload_manifest USING (upload_id)
    QUALIFY row_number() OVER (PARTITION BY provider, body ORDER BY received_at, upload_id) = 1
)
SELECT provider, coalesce(meter_id, file_name) AS series_id, interval_end, kwh, upload_id, line_no
FROM normalize_uploads
JOIN counted USING (upload_id)
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY provider, series_id, interval_end
    ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1
