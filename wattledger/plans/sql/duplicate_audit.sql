-- uses: stage_readings
SELECT feed, meter_id, interval_end, count(*) AS copies,
       CASE count(DISTINCT kwh) WHEN 0 THEN 'blank' WHEN 1 THEN 'exact' ELSE 'conflict' END AS kind,
       list(kwh ORDER BY received_at, line_id)[-1] AS kept_kwh,
       if(count(DISTINCT kwh) > 1, list(kwh ORDER BY received_at, line_id), NULL) AS kwh_values
FROM stage_readings
GROUP BY feed, meter_id, interval_end
HAVING count(*) > 1
