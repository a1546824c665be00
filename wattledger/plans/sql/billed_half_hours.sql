-- uses: settled_sites, tou_calendar, allocate_generation, billed_portfolios
SELECT a.*, site, allocation_pct, tariff_id, tou, rate_zar_per_kwh, allocated_kwh * rate_zar_per_kwh AS charge_zar
FROM allocate_generation a
JOIN billed_portfolios USING (portfolio_id, billing_month)
JOIN settled_sites USING (portfolio_id, meter_id)
LEFT JOIN tou_calendar USING (tariff_id, interval_end)
