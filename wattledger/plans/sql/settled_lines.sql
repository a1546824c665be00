-- uses: classified_lines
SELECT * FROM classified_lines WHERE reason IS NULL
