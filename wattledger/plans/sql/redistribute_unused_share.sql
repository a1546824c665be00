-- uses: share_totals, billed_half_hours, settle_month
-- A site is satisfied if the pot reaches for everyone at the level that just covers that site.
WITH takers AS (
    SELECT *, generation_kwh * least(total_pct, 100) / 100 AS pot, consumption_kwh / allocation_pct AS own_level
    FROM billed_half_hours
    JOIN share_totals USING (portfolio_id, billing_month)
    WHERE consumption_kwh IS NOT NULL AND allocation_pct > 0
), judged AS (
    SELECT *, sum(consumption_kwh) OVER (rising ROWS UNBOUNDED PRECEDING) + own_level
        * coalesce(sum(allocation_pct) OVER (rising ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
            0) <= pot AS satisfied
    FROM takers
    WINDOW rising AS (PARTITION BY portfolio_id, interval_end ORDER BY own_level, meter_id)
), served AS (
    SELECT *, if(satisfied, consumption_kwh,
           allocation_pct * (pot - sum(if(satisfied, consumption_kwh, 0)) OVER together)
        / sum(if(satisfied, 0, allocation_pct)) OVER together) AS received
    FROM judged
    WINDOW together AS (PARTITION BY portfolio_id, interval_end)
)
SELECT portfolio_id, billing_month, meter_id, s.allocated_kwh, coalesce(sum(received), 0) AS redistributed_kwh,
       coalesce(sum(received * rate_zar_per_kwh), 0) AS wheeling_zar
FROM settle_month s
LEFT JOIN served USING (portfolio_id, billing_month, meter_id)
GROUP BY ALL
