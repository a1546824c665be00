-- uses: billed_half_hours
WITH shared AS (
    SELECT *, sum(allocated_kwh) OVER half_hour AS together, row_number() OVER half_hour = 1 AS once,
           if(together - consumption_kwh > 1e-9, together - consumption_kwh, NULL) AS excess
    FROM billed_half_hours
    WINDOW half_hour AS (PARTITION BY meter_id, interval_end)
)
SELECT billing_month, meter_id, count(DISTINCT portfolio_id) AS portfolio_count,
       coalesce(sum(consumption_kwh) FILTER (once), 0) AS consumption_kwh,
       coalesce(sum(allocated_kwh), 0) AS allocated_kwh,
       count(excess) FILTER (once) AS excess_intervals, coalesce(sum(excess) FILTER (once), 0) AS excess_kwh,
       coalesce(sum(excess * allocated_kwh / together * rate_zar_per_kwh), 0) AS excess_zar
FROM shared
GROUP BY billing_month, meter_id
