-- uses: allocate_generation, unallocated_pool
-- Only these three of the seven rules can be broken by data.
SELECT portfolio_id, billing_month, rule, meter_id, count(*) AS violations, min(interval_end) AS first_end,
       max(interval_end) AS last_end
FROM (
    SELECT *, 'negative_allocation' AS rule FROM allocate_generation WHERE allocated_kwh < -1e-9
    UNION ALL BY NAME
    SELECT *, 'site_balance' AS rule FROM allocate_generation WHERE generation_kwh IS NULL
           AND consumption_kwh IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'negative_pool' AS rule FROM unallocated_pool WHERE unallocated_kwh < -1e-9
)
GROUP BY ALL
