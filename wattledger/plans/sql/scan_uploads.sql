-- uses: upload_cells, upload_manifest
WITH lines AS (
    SELECT m.upload_id, m.file_name, c.*, l.line_no, h.cells AS header,
           l.open_quote OR len(l.cells) > len(h.cells) AS malformed, if(malformed, NULL, l.cells) AS sound_cells
    FROM upload_manifest m
    JOIN provider_contracts c USING (provider)
    JOIN upload_cells h ON h.upload_id = m.upload_id AND h.line_no = 0
    JOIN upload_cells l ON l.upload_id = m.upload_id AND l.line_no > 0
    WHERE status = 'ok'
), valued AS (
    SELECT *, translate(sound_cells[list_position(header, value_column)], decimal_mark || '.',
           '.' || decimal_mark) AS text
    FROM lines
)
SELECT upload_id, line_no, provider, provider || ':' || file_name AS source,
       if(meter_column IS NULL, NULL, sound_cells[list_position(header, meter_column)]) AS meter_id,
       sound_cells[list_position(header, label_column)]
           || if(clock_column IS NULL, '', ' ' || sound_cells[list_position(header, clock_column)]) AS label_text,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS reading,
       malformed
FROM valued
