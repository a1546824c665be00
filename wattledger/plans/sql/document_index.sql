-- uses: stored_portfolios, configured_meters, interval_reconciliation, total_billed
-- The rendered documents without their text.
SELECT portfolio_id, billing_month, 'quality_report' AS kind, count(intervals) AS meters, NULL::VARCHAR AS total_text
FROM stored_portfolios
LEFT JOIN configured_meters USING (portfolio_id, billing_month)
LEFT JOIN interval_reconciliation USING (billing_month, meter_id)
WHERE well_formed
GROUP BY portfolio_id, billing_month
UNION ALL
SELECT portfolio_id, billing_month, 'monthly_summary', invoices, format('ZAR {:,.2f}', total_zar) FROM total_billed
