-- The non-empty lines of each upload; the header is line 0.
SELECT upload_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM (
    SELECT upload_id, [l FOR l IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''),
           '\r?\n') IF l != ''] AS lines
    FROM raw_uploads
)
