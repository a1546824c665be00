-- uses: classified_lines, stored_portfolios
WITH listed AS (
    SELECT portfolio_id, billing_month, invoiced_at, generator_meter AS meter_id FROM stored_portfolios
    UNION
    SELECT portfolio_id, billing_month, invoiced_at, meter_id FROM stored_portfolios JOIN sites USING (portfolio_id)
)
SELECT l.* REPLACE (c.portfolio_id || '/' || l.meter_id AS meter_id)
FROM classified_lines l
JOIN listed c ON c.billing_month = l.billing_month AND c.meter_id = l.meter_id
WHERE l.reason IS NULL AND l.received_at <= c.invoiced_at
