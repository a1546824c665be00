-- uses: screened_readings
SELECT billing_month, meter_id, count(*) AS expected, count(*) FILTER (flag = 'missing') AS missing_rows,
       count(*) FILTER (flag != 'missing' AND kwh IS NULL) AS present_null, count(kwh) AS measured,
       arg_min(kwh IS NOT NULL, interval_end) AS first_present, arg_max(kwh IS NOT NULL, interval_end) AS last_present,
       if(count(kwh) < count(*), 'warning', 'info') AS severity
FROM screened_readings
GROUP BY billing_month, meter_id
