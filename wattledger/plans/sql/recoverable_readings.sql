-- uses: feed_half_hours, canonical_readings, meter_reconciliation
WITH claimed AS (
    SELECT billing_month, upper(regexp_replace(meter_id, '\s', '', 'g')) AS folded, meter_id AS billed_meter_id,
           list(meter_id) OVER (PARTITION BY billing_month, folded) AS spellings
    FROM meter_reconciliation
    WHERE status != 'unconfigured'
), unused AS (
    SELECT *, upper(regexp_replace(meter_id, '\s', '', 'g')) AS folded
    FROM feed_half_hours
    ANTI JOIN (FROM meter_reconciliation WHERE status = 'matched') USING (feed, billing_month, meter_id)
)
SELECT u.feed, u.billing_month, u.meter_id, billed_meter_id,
       if(u.meter_id = billed_meter_id, 'rival_feed', 'misspelt_serial') AS kind,
       count(u.kwh) FILTER (c.kwh IS NULL) AS recoverable, count(u.kwh) FILTER (c.kwh IS NOT NULL) AS shared,
       avg(abs(u.kwh - c.kwh)) AS mean_difference_kwh
FROM unused u
JOIN claimed USING (billing_month, folded)
LEFT JOIN canonical_readings c ON c.meter_id = billed_meter_id AND c.interval_end = u.interval_end
WHERE u.meter_id = billed_meter_id OR NOT list_contains(spellings, u.meter_id)
GROUP BY ALL
