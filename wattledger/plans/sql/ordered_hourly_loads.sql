-- uses: canonical_readings, half_hour_grid
SELECT feed, billing_month, start_minute // 60 AS local_hour, list(kwh ORDER BY kwh) AS ordered
FROM canonical_readings JOIN half_hour_grid USING (billing_month, interval_end)
WHERE flag = 'actual' AND kwh IS NOT NULL GROUP BY ALL
