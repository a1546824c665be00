-- uses: stored_portfolios, generation_account, total_billed
SELECT portfolio_id, billing_month, allocated_kwh * (sell + levy) + unrounded_zar AS revenue_zar,
       allocated_kwh * levy + unrounded_zar AS passed_on_zar, generation_kwh * buy AS purchase_zar,
       unallocated_kwh * buy AS surplus_cost_zar, allocated_kwh * sell - purchase_zar AS margin_zar,
       margin_zar / nullif(generation_kwh, 0) AS margin_zar_per_kwh
FROM generation_account
JOIN total_billed USING (portfolio_id, billing_month)
JOIN stored_portfolios USING (portfolio_id, billing_month)
