-- uses: stored_portfolios, configured_meters, successive_lines
SELECT portfolio_id, feed, line_id, meter_id, interval_end, previous_kwh, kwh,
       CASE WHEN previous_kwh IS NULL THEN 'added' WHEN kwh IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind
FROM successive_lines
JOIN configured_meters USING (billing_month, meter_id)
JOIN stored_portfolios USING (portfolio_id, billing_month)
WHERE kwh IS DISTINCT FROM previous_kwh AND invoiced_at < received_at
