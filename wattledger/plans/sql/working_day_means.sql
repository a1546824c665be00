-- uses: trusted_site_readings
SELECT meter_id, list(kwh ORDER BY start_minute) AS day
FROM (SELECT meter_id, start_minute, avg(kwh) AS kwh FROM trusted_site_readings WHERE workday GROUP BY ALL)
GROUP BY meter_id HAVING count(*) = 48 AND avg(kwh) > 0 ORDER BY meter_id
