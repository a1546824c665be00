-- uses: settled_portfolios, settlement_status
SELECT p.* FROM settled_portfolios p JOIN settlement_status USING (portfolio_id, billing_month) WHERE status = 'billed'
