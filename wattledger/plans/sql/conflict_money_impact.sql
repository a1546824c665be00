-- uses: first_arrival_invoices, half_hour_grid, duplicate_audit, site_month_details
WITH disputes AS (
    SELECT billing_month, meter_id, count(*) AS conflicts
    FROM duplicate_audit d
    JOIN half_hour_grid g ON g.interval_end = time_bucket(INTERVAL 30 MINUTE, d.interval_end + INTERVAL 1799 SECOND)
    WHERE kind = 'conflict'
    GROUP BY ALL
)
SELECT portfolio_id, billing_month, meter_id, coalesce(conflicts, 0) AS conflicts, l.cents AS last_wins_cents,
       f.cents AS first_wins_cents, l.cents - f.cents AS difference_cents
FROM site_month_details l
FULL JOIN first_arrival_invoices f USING (portfolio_id, billing_month, meter_id)
LEFT JOIN disputes USING (billing_month, meter_id)
