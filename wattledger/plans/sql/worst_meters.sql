-- uses: meter_reconciliation, interval_reconciliation
SELECT billing_month, feed,
       row_number() OVER (PARTITION BY billing_month, feed
                          ORDER BY unbilled_null DESC, intervals - actual DESC, meter_id)::INTEGER AS place,
       meter_id, unbilled_null, intervals - actual AS untrusted, 100 * untrusted / intervals AS untrusted_pct
FROM interval_reconciliation
JOIN meter_reconciliation USING (billing_month, meter_id)
WHERE actual < intervals
QUALIFY place <= 10
