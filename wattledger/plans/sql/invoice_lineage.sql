-- uses: repaired_readings, billed_half_hours
SELECT portfolio_id, billing_month, meter_id,
       CASE WHEN decision IS NULL THEN source WHEN decision = 'refused' THEN 'unbilled' ELSE 'gap_fill' END AS origin,
       count(*) AS intervals, coalesce(sum(allocated_kwh), 0) AS allocated_kwh,
       coalesce(sum(charge_zar), 0) AS wheeling_zar
FROM billed_half_hours
JOIN repaired_readings USING (billing_month, meter_id, interval_end)
GROUP BY ALL
