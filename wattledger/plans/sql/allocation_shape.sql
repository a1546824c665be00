-- uses: billed_half_hours, generation_account
SELECT portfolio_id, billing_month, meter_id,
       100 * count(*) FILTER (abs(h.allocated_kwh - consumption_kwh) <= 1e-9) / count(*) AS cap_binding_pct,
       100 * sum(residual_kwh) / nullif(sum(consumption_kwh), 0) AS residual_pct, unallocated_pct
FROM billed_half_hours h
JOIN generation_account USING (portfolio_id, billing_month)
GROUP BY ALL
