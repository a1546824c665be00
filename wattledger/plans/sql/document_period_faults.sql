SELECT tariff_id AS document_id FROM {{tariff_violations: bucket_texts = document_buckets}}
