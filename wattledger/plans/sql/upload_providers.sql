SELECT upload_id, file_name, received_at, count(provider) AS matches, if(matches = 1, max(provider), NULL) AS provider
FROM raw_uploads
LEFT JOIN provider_contracts ON regexp_full_match(file_name, replace(regexp_escape(file_glob), '\*', '.*'), 's')
GROUP BY upload_id, file_name, received_at
