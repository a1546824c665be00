SELECT sha256(body) AS content_hash, strlen(body) AS size_bytes, upload_id AS first_upload_id, file_name,
       make_timestamp(epoch_us(received_at)) AS first_received_at, count(*) OVER (PARTITION BY body) AS deliveries
FROM raw_uploads
QUALIFY row_number() OVER (PARTITION BY body ORDER BY received_at, upload_id) = 1
