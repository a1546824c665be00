-- uses: stored_portfolios, stored_rates, monthly_summary
SELECT portfolio_id, billing_month, meter_id, tou, consumption_kwh * grid_zar_per_kwh AS grid_only_zar,
       residual_kwh * grid_zar_per_kwh + allocated_kwh * (sell + r.rate_zar_per_kwh + levy) AS with_wheeling_zar,
       allocated_kwh * (grid_zar_per_kwh - sell - r.rate_zar_per_kwh - levy) AS saving_zar,
       100 * saving_zar / nullif(grid_only_zar, 0) AS saving_pct
FROM monthly_summary
JOIN stored_portfolios USING (portfolio_id, billing_month)
JOIN stored_rates r USING (tariff_id, tou)
