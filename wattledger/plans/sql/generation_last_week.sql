-- uses: ingest_generation_feed, half_hour_grid, stored_portfolios
WITH week AS (SELECT billing_month, interval_end FROM half_hour_grid ORDER BY interval_end DESC LIMIT 336),
     known AS (FROM ingest_generation_feed WHERE flag = 'actual' AND kwh IS NOT NULL)
SELECT portfolio_id, w.interval_end, a.kwh AS actual_kwh, b.kwh AS baseline_kwh, capacity_mw
FROM stored_portfolios
JOIN week w USING (billing_month)
LEFT JOIN known a ON a.meter_id = generator_meter AND a.interval_end = w.interval_end
LEFT JOIN known b ON b.meter_id = generator_meter AND b.interval_end = w.interval_end - INTERVAL 1 DAY
WHERE capacity_mw > 0 AND generator_meter IN (
    SELECT meter_id FROM known ANTI JOIN week USING (interval_end) GROUP BY ALL HAVING count(*) >= 336)
