-- uses: half_hour_grid, configured_meters, canonical_readings
SELECT billing_month, meter_id,
       CASE WHEN feed IS NULL THEN 'no_data' WHEN n IS NULL THEN 'unconfigured' ELSE 'matched' END AS status,
       coalesce(n, 0) AS portfolio_count, feed
FROM (SELECT billing_month, meter_id, count(*) AS n FROM configured_meters GROUP BY ALL)
FULL JOIN (SELECT DISTINCT billing_month, meter_id, feed FROM canonical_readings) USING (billing_month, meter_id)
WHERE billing_month IN (SELECT billing_month FROM half_hour_grid)
