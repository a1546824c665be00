-- uses: billed_half_hours
SELECT portfolio_id, billing_month, meter_id, site,
       coalesce(sum(allocated_kwh) FILTER (flag = 'actual'), 0) AS actual_kwh,
       coalesce(sum(allocated_kwh) FILTER (flag = 'interpolated'), 0) AS interpolated_kwh,
       coalesce(sum(allocated_kwh) FILTER (flag = 'estimated'), 0) AS estimated_kwh,
       coalesce(sum(allocated_kwh) FILTER (flag = 'suspect'), 0) AS suspect_kwh
FROM billed_half_hours
GROUP BY ALL
