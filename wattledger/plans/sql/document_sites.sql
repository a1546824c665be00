-- uses: document_objects
SELECT document_id, generate_subscripts(entries, 1) AS site_ord, unnest(entries) AS entry
FROM (SELECT document_id, doc -> '$.sites[*]' AS entries FROM document_objects)
