-- uses: stored_portfolios
-- Each portfolio gets its own copy of every meter, named after it, so that it can have its own cut-off.
SELECT * REPLACE (if(trim(generator_meter, ' ') != '', portfolio_id || '/' || generator_meter, NULL) AS generator_meter)
FROM stored_portfolios
WHERE invoiced_at IS NOT NULL
