-- uses: stored_portfolios
SELECT * FROM stored_portfolios
