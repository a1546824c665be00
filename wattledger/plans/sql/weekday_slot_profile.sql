-- uses: trusted_readings
SELECT billing_month, meter_id, weekday, slot_min, count(*) AS samples, avg(kwh) AS mean_kwh
FROM trusted_readings
GROUP BY ALL
