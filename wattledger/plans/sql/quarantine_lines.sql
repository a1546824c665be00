-- uses: classified_lines
SELECT feed, line_id, reason, file_name, label_text, value_text FROM classified_lines WHERE reason IS NOT NULL
