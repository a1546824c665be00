-- uses: successive_lines
SELECT feed, meter_id, interval_end, row_number() OVER arrival AS version_no, kwh, file_name,
       received_at AS known_from, lead(received_at) OVER arrival AS known_to
FROM successive_lines
WHERE copy_no = 1 OR kwh IS DISTINCT FROM previous_kwh
WINDOW arrival AS (PARTITION BY feed, meter_id, interval_end ORDER BY copy_no)
