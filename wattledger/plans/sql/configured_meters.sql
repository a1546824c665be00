-- uses: settled_portfolios, settled_sites
SELECT portfolio_id, billing_month, meter_id, bool_or(is_site) AS is_site
FROM (
    SELECT portfolio_id, billing_month, generator_meter AS meter_id, false AS is_site FROM settled_portfolios
    UNION ALL
    SELECT portfolio_id, billing_month, meter_id, true FROM settled_portfolios JOIN settled_sites USING (portfolio_id)
)
WHERE trim(meter_id, ' ') != ''
GROUP BY ALL
