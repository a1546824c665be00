-- uses: upload_lines, upload_providers
-- Cut at its quotes, a line's odd pieces lie outside them; only delimiters there become cell borders.
WITH cut AS (
    SELECT upload_id, line_no, string_split(line, '"') AS pieces,
           string_split(array_to_string(
               list_transform(pieces, lambda piece, i: if(i % 2 = 1, replace(piece, field_delimiter, chr(10)), piece)),
               '"'
           ), chr(10)) AS raw
    FROM upload_lines
    JOIN upload_providers USING (upload_id)
    JOIN provider_contracts USING (provider)
)
SELECT upload_id, line_no, len(pieces) % 2 = 0 AS open_quote,
       [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN raw] AS cells
FROM cut
