-- uses: stage_readings
SELECT *, row_number() OVER arrival AS copy_no, lag(kwh) OVER arrival AS previous_kwh
FROM stage_readings
WINDOW arrival AS (PARTITION BY feed, meter_id, interval_end ORDER BY received_at, line_id)
