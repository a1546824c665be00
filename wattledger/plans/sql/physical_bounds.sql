-- uses: stored_portfolios, ingest_generation_feed
SELECT portfolio_id, p.billing_month, meter_id, capacity_mw * 1000 * 0.5 AS cap_kwh,
       count(*) FILTER (kwh > capacity_mw * 1000 * 0.5) AS over_cap, count(*) FILTER (kwh < 0) AS negative,
       max(kwh) AS max_kwh, min(kwh) AS min_kwh, if(over_cap + negative > 0, 'warning', 'info') AS severity
FROM stored_portfolios p
JOIN ingest_generation_feed g ON g.billing_month = p.billing_month AND g.meter_id = p.generator_meter
GROUP BY portfolio_id, p.billing_month, meter_id, capacity_mw
