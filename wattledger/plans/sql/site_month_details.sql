-- uses: settled_portfolios, billed_half_hours, settle_month
WITH counted AS (
    SELECT portfolio_id, billing_month, meter_id, count(*) AS intervals,
           count(*) FILTER (consumption_kwh IS NULL) AS excluded_intervals
    FROM billed_half_hours
    GROUP BY ALL
)
SELECT s.*, round(invoice_zar * 100)::BIGINT AS cents, intervals, excluded_intervals, invoiced_at
FROM settle_month s
JOIN counted USING (portfolio_id, billing_month, meter_id)
JOIN settled_portfolios USING (portfolio_id, billing_month)
