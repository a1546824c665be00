-- uses: assess_readings, half_hour_grid, configured_meters
SELECT meter_id, interval_end,
       CASE WHEN kwh IS NULL THEN 'refused'
            WHEN flag = 'actual' AND day(local_day) = 17 THEN 'holdout' END AS kind,
       kwh AS actual_kwh,
       if(kwh IS NULL, NULL, avg(if(flag = 'actual' AND day(local_day) != 17, kwh, NULL))
           OVER (PARTITION BY billing_month, meter_id, weekday, slot_min)) AS baseline_kwh
FROM assess_readings
JOIN half_hour_grid USING (billing_month, interval_end)
SEMI JOIN (FROM configured_meters WHERE is_site) USING (billing_month, meter_id)
QUALIFY kind IS NOT NULL AND count_if(flag = 'actual') OVER (PARTITION BY billing_month, meter_id) >= 336
