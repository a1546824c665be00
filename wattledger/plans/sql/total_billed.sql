-- uses: site_month_details
SELECT portfolio_id, billing_month, count(*) AS invoices, sum(cents)::BIGINT AS total_cents,
       total_cents / 100 AS total_zar, sum(wheeling_zar) AS unrounded_zar
FROM site_month_details
GROUP BY portfolio_id, billing_month
