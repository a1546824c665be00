-- uses: half_hour_grid, billed_half_hours, settle_month
WITH periods AS (
    SELECT portfolio_id, billing_month, meter_id, interval_end, local_day, tou,
           least(sum(entitlement_kwh), sum(consumption_kwh)) AS matched
    FROM billed_half_hours
    JOIN half_hour_grid USING (billing_month, interval_end)
    WHERE allocated_kwh IS NOT NULL
    GROUP BY portfolio_id, billing_month, meter_id, GROUPING SETS ((interval_end), (local_day), (tou), ())
)
SELECT portfolio_id, billing_month, meter_id,
       coalesce(sum(matched) FILTER (interval_end IS NOT NULL), 0) AS half_hourly_kwh,
       coalesce(sum(matched) FILTER (local_day IS NOT NULL), 0) AS daily_kwh,
       coalesce(sum(matched) FILTER (tou IS NOT NULL), 0) AS bucket_kwh,
       coalesce(sum(matched) FILTER (interval_end IS NULL AND local_day IS NULL AND tou IS NULL), 0) AS monthly_kwh
FROM settle_month
LEFT JOIN periods USING (portfolio_id, billing_month, meter_id)
GROUP BY ALL
