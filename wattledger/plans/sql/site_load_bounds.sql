-- uses: stored_sites, canonical_readings
SELECT portfolio_id, billing_month, site_ord, meter_id,
       if(max_demand_kw IS NULL, NULL, count(*) FILTER (kwh - max_demand_kw * 0.5 > 1e-9)) AS over_limit,
       count(*) FILTER (kwh < 0) AS negative, 2 * max(kwh) AS peak_kw,
       min(interval_end) FILTER (peak - kwh <= 1e-9) AS peak_end,
       if(over_limit > 0 OR negative > 0, 'warning', 'info') AS severity
FROM portfolios
JOIN stored_sites USING (portfolio_id)
JOIN (
    SELECT *, max(kwh) OVER (PARTITION BY billing_month, meter_id) AS peak FROM canonical_readings
) USING (billing_month, meter_id)
GROUP BY portfolio_id, billing_month, site_ord, meter_id, max_demand_kw
