SELECT document_id, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
FROM config_documents
