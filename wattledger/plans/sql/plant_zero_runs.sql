-- uses: stored_portfolios, value_runs
SELECT portfolio_id, r.*
FROM value_runs r
JOIN stored_portfolios p ON p.billing_month = r.billing_month AND p.generator_meter = r.meter_id
WHERE kind = 'zero_run'
