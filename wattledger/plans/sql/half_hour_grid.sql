-- uses: settlement_rules, stored_portfolios
WITH months AS (
    SELECT DISTINCT billing_month, zone_name, try_cast(billing_month || '-01' AS TIMESTAMP) AS first_day
    FROM stored_portfolios, settlement_rules
    WHERE well_formed
), ends AS (
    SELECT billing_month, zone_name,
           unnest(generate_series(timezone('UTC', timezone(zone_name, first_day)) + INTERVAL 30 MINUTE,
                                  timezone('UTC', timezone(zone_name, first_day + INTERVAL 1 MONTH)),
                                  INTERVAL 30 MINUTE)) AS interval_end
    FROM months
), clocks AS (
    SELECT billing_month, interval_end,
           timezone(zone_name, timezone('UTC', interval_end)) AS local_end,
           timezone(zone_name, timezone('UTC', interval_end - INTERVAL 30 MINUTE)) AS local_start
    FROM ends
)
SELECT billing_month, interval_end,
       (isodow(local_end) - 1)::INTEGER AS weekday,
       (hour(local_end) * 60 + minute(local_end))::INTEGER AS slot_min,
       local_start::DATE AS local_day,
       isodow(local_start) <= 5 AS workday,
       hour(local_start) * 60 + minute(local_start) AS start_minute
FROM clocks
