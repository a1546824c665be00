-- uses: canonical_readings, half_hour_grid, configured_meters
WITH week AS (SELECT billing_month, interval_end FROM half_hour_grid ORDER BY interval_end DESC LIMIT 336),
     known AS (FROM canonical_readings WHERE flag = 'actual' AND kwh IS NOT NULL)
SELECT m.meter_id, w.interval_end, a.kwh AS actual_kwh, b.kwh AS baseline_kwh
FROM (SELECT DISTINCT billing_month, meter_id FROM configured_meters WHERE is_site) m
JOIN week w USING (billing_month)
LEFT JOIN known a ON a.meter_id = m.meter_id AND a.interval_end = w.interval_end
LEFT JOIN known b ON b.meter_id = m.meter_id AND b.interval_end = w.interval_end - INTERVAL 7 DAY
WHERE m.meter_id IN (
    SELECT meter_id FROM known ANTI JOIN week USING (interval_end) GROUP BY ALL HAVING count(*) >= 336)
