-- uses: trusted_readings
WITH points AS (
    SELECT t.billing_month, t.meter_id, t.interval_end, t.kwh, (b.kwh + a.kwh) / 2 AS line, avg(o.kwh) AS profile
    FROM trusted_readings t
    JOIN trusted_readings o USING (billing_month, meter_id, weekday, slot_min)
    JOIN trusted_readings b ON (b.billing_month, b.meter_id, b.interval_end)
        = (t.billing_month, t.meter_id, t.interval_end - INTERVAL 30 MINUTE)
    JOIN trusted_readings a ON (a.billing_month, a.meter_id, a.interval_end)
        = (t.billing_month, t.meter_id, t.interval_end + INTERVAL 30 MINUTE)
    WHERE o.interval_end != t.interval_end
    GROUP BY ALL
)
SELECT billing_month, meter_id, count(*) AS points, avg(kwh) AS mean_kwh, avg(abs(line - kwh)) AS interpolation_mae,
       avg(abs(profile - kwh)) AS profile_mae
FROM points
GROUP BY ALL
