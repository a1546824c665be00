-- uses: allocate_generation
WITH pooled AS (
    SELECT portfolio_id, interval_end, billing_month, generation_kwh, coalesce(sum(allocated_kwh), 0) AS taken,
           count(*) - count(allocated_kwh) AS unknown_sites
    FROM allocate_generation
    GROUP BY portfolio_id, interval_end, billing_month, generation_kwh
)
SELECT portfolio_id, interval_end, billing_month, generation_kwh, taken AS allocated_kwh,
       if(abs(generation_kwh - taken) <= 1e-9, 0, generation_kwh - taken) AS unallocated_kwh, unknown_sites
FROM pooled
