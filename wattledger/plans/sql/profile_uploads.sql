-- uses: upload_lines
WITH counted AS (
    SELECT upload_id, line_no, [len(bare) - len(replace(bare, mark, '')) FOR mark IN [',', ';', chr(9), '|']] AS marks
    FROM (SELECT *, regexp_replace(line, '"[^"]*"?', '', 'g') AS bare FROM upload_lines)
), headers AS (
    SELECT upload_id, list_max(marks) AS most, if(most > 0, list_position(marks, most), NULL) AS choice
    FROM counted
    WHERE line_no = 0
), shapes AS (
    SELECT upload_id, most, choice, count(*) AS line_count,
           count(*) FILTER (marks[choice] < most) AS short_lines, count(*) FILTER (marks[choice] > most) AS long_lines
    FROM counted
    JOIN headers USING (upload_id)
    GROUP BY ALL
)
SELECT upload_id, starts_with(body, chr(65279)) AS has_bom,
       CASE WHEN NOT contains(body, chr(10)) THEN 'none' WHEN NOT contains(body, chr(13) || chr(10)) THEN 'lf'
            WHEN contains(replace(body, chr(13) || chr(10), ''), chr(10)) THEN 'mixed' ELSE 'crlf' END AS line_ending,
       ends_with(body, chr(10)) AS final_newline, coalesce(line_count, 0) AS line_count,
       ['comma', 'semicolon', 'tab', 'bar'][choice] AS delimiter_name, coalesce(most + 1, 0) AS header_cells,
       coalesce(short_lines, 0) AS short_lines, coalesce(long_lines, 0) AS long_lines
FROM raw_uploads
LEFT JOIN shapes USING (upload_id)
