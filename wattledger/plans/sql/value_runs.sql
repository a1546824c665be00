-- uses: screened_readings
SELECT billing_month, meter_id, min(interval_end) AS span_start, max(interval_end) AS span_end, count(*) AS intervals,
       kwh, if(kwh = 0, 'zero_run', 'frozen_reading') AS kind
FROM screened_readings
WHERE in_run
GROUP BY billing_month, meter_id, stretch, kwh
