-- uses: settled_portfolios, settled_sites, portfolio_violations, silent_meters, assess_readings
WITH ready AS (
    FROM settled_portfolios
    ANTI JOIN portfolio_violations USING (portfolio_id, billing_month)
    ANTI JOIN silent_meters USING (portfolio_id, billing_month)
)
SELECT portfolio_id, p.billing_month, s.meter_id, c.interval_end, c.flag,
       g.kwh AS generation_kwh, c.kwh AS consumption_kwh, g.kwh * (allocation_pct / 100) AS entitlement_kwh,
       if(g.kwh IS NULL OR c.kwh IS NULL, NULL, least(entitlement_kwh, c.kwh)) AS allocated_kwh,
       if(abs(c.kwh - allocated_kwh) <= 1e-9, 0, c.kwh - allocated_kwh) AS residual_kwh
FROM ready p
JOIN settled_sites s USING (portfolio_id)
JOIN assess_readings c ON c.billing_month = p.billing_month AND c.meter_id = s.meter_id
LEFT JOIN assess_readings g ON g.interval_end = c.interval_end AND g.meter_id = p.generator_meter
