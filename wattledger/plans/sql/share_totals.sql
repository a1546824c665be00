-- uses: stored_sites
SELECT portfolio_id, billing_month, count(site_ord) AS site_count, coalesce(sum(allocation_pct), 0) AS total_pct,
       if(abs(total_pct - 100) < 1e-9, 'info', 'warning') AS severity
FROM portfolios
LEFT JOIN stored_sites USING (portfolio_id)
GROUP BY portfolio_id, billing_month
