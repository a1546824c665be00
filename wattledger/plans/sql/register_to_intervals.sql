-- uses: register_lines
WITH winners AS (
    SELECT serial AS meter_id, wall - to_minutes(offset_minutes) AS interval_end, reading
    FROM register_lines
    WHERE wall IS NOT NULL AND trim(serial, ' ') != ''
    QUALIFY row_number() OVER (PARTITION BY meter_id, interval_end ORDER BY received_at DESC, line_id DESC) = 1
), steps AS (
    SELECT *, lag(interval_end) OVER meter AS interval_start, lag(reading) OVER meter AS earlier
    FROM winners
    WHERE reading IS NOT NULL
    WINDOW meter AS (PARTITION BY meter_id ORDER BY interval_end)
)
SELECT meter_id, interval_end, interval_start,
       CASE WHEN reading >= earlier THEN reading - earlier
            WHEN earlier >= 900000 AND reading < 100000 THEN reading - earlier + 1000000 END AS kwh,
       CASE WHEN reading >= earlier THEN if(interval_start + INTERVAL 30 MINUTE = interval_end, 'regular', 'irregular')
            WHEN earlier >= 900000 AND reading < 100000 THEN 'rollover'
            ELSE 'reset' END AS kind
FROM steps
WHERE earlier IS NOT NULL
