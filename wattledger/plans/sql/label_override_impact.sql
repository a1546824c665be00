-- uses: documented_label_invoices, site_month_details
SELECT portfolio_id, billing_month, meter_id, d.cents AS documented_cents, a.cents AS asserted_cents,
       a.cents - d.cents AS difference_cents
FROM documented_label_invoices d
FULL JOIN site_month_details a USING (portfolio_id, billing_month, meter_id)
