-- uses: half_hour_grid, settled_lines, duplicate_audit, trusted_readings
WITH replaced AS (
    SELECT feed, meter_id, interval_end, half_hour_end, kept_kwh,
           last(kwh ORDER BY received_at, line_id) AS replaced_kwh
    FROM duplicate_audit
    JOIN settled_lines USING (feed, meter_id, interval_end)
    WHERE kwh != kept_kwh
    GROUP BY ALL
)
SELECT r.feed, r.meter_id, r.interval_end, kept_kwh, replaced_kwh,
       avg(t.kwh) / if(r.feed = 'power', 2, 1) AS expected_kwh,
       CASE WHEN expected_kwh IS NULL THEN 'unknown'
            WHEN abs(kept_kwh - expected_kwh) - abs(replaced_kwh - expected_kwh) > 1e-9 THEN 'doubtful'
            ELSE 'plausible' END AS verdict
FROM replaced r
JOIN half_hour_grid g ON g.interval_end = r.half_hour_end
LEFT JOIN trusted_readings t ON t.meter_id = r.meter_id AND t.billing_month = g.billing_month
    AND t.weekday = g.weekday AND t.slot_min = g.slot_min AND t.interval_end != g.interval_end
GROUP BY r.feed, r.meter_id, r.interval_end, kept_kwh, replaced_kwh
