-- uses: half_hour_grid, weekday_slot_profile, plant_zero_runs, billed_half_hours
WITH supposed AS (
    SELECT portfolio_id, span_start, billing_month, intervals, interval_end, mean_kwh
    FROM (SELECT *, unnest(generate_series(span_start, span_end, INTERVAL 30 MINUTE)) AS interval_end
        FROM plant_zero_runs)
    JOIN half_hour_grid USING (billing_month, interval_end)
    LEFT JOIN weekday_slot_profile USING (billing_month, meter_id, weekday, slot_min)
), shared AS (
    SELECT s.*, rate_zar_per_kwh,
           sum(if(consumption_kwh IS NULL, 0,
               least(coalesce(mean_kwh, 0) * allocation_pct / 100, consumption_kwh))) AS extra
    FROM supposed s
    JOIN billed_half_hours h ON h.portfolio_id = s.portfolio_id AND h.interval_end = s.interval_end
    GROUP BY ALL
)
SELECT portfolio_id, span_start, billing_month, intervals, count(*) - count(mean_kwh) AS unprofiled,
       coalesce(sum(mean_kwh), 0) AS estimated_kwh, sum(extra) AS extra_allocated_kwh,
       sum(extra * rate_zar_per_kwh) AS extra_wheeling_zar
FROM shared
GROUP BY ALL
