-- uses: allocate_generation, unallocated_pool
WITH by_site AS (
    SELECT portfolio_id, billing_month,
           count(*) FILTER (allocated_kwh - consumption_kwh > 1e-9) AS over_consumption,
           count(*) FILTER (allocated_kwh - entitlement_kwh > 1e-9) AS over_entitlement,
           count(*) FILTER (allocated_kwh < -1e-9) AS negative_allocation,
           count(*) FILTER (residual_kwh < -1e-9) AS negative_residual,
           count(*) FILTER ((consumption_kwh IS NULL) != (parts IS NULL)
                            OR abs(consumption_kwh - parts) > 1e-9 + 1e-5 * abs(parts)) AS site_balance
    FROM (SELECT *, allocated_kwh + residual_kwh AS parts FROM allocate_generation)
    GROUP BY ALL
), by_pool AS (
    SELECT portfolio_id, billing_month,
           count(*) FILTER (unallocated_kwh < -1e-9) AS negative_pool,
           count(*) FILTER ((generation_kwh IS NULL) != (parts IS NULL)
                            OR abs(generation_kwh - parts) > 1e-9 + 1e-5 * abs(parts)) AS pool_balance
    FROM (SELECT *, allocated_kwh + unallocated_kwh AS parts FROM unallocated_pool)
    GROUP BY ALL
)
SELECT portfolio_id, billing_month, rule, violations, violations = 0 AS passed
FROM (FROM by_site JOIN by_pool USING (portfolio_id, billing_month))
UNPIVOT (violations FOR rule IN (
    over_consumption, over_entitlement, negative_allocation, negative_residual, site_balance, negative_pool,
    pool_balance
))
