-- uses: unallocated_pool, billed_portfolios
SELECT *, 100 * unallocated_kwh / nullif(generation_kwh, 0) AS unallocated_pct
FROM (
    SELECT portfolio_id, billing_month, coalesce(sum(generation_kwh), 0) AS generation_kwh,
           sum(allocated_kwh) AS allocated_kwh, coalesce(sum(unallocated_kwh), 0) AS unallocated_kwh
    FROM unallocated_pool
    SEMI JOIN billed_portfolios USING (portfolio_id, billing_month)
    GROUP BY portfolio_id, billing_month
)
