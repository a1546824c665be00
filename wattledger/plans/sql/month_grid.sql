-- uses: load_config_documents
WITH months AS (
    SELECT billing_month, zone_name, try_cast(billing_month || '-01' AS TIMESTAMP) AS first_day,
           generate_series(timezone('UTC', timezone(zone_name, first_day)) + INTERVAL 30 MINUTE,
                           timezone('UTC', timezone(zone_name, first_day + INTERVAL 1 MONTH)),
                           INTERVAL 30 MINUTE) AS ends
    FROM (SELECT DISTINCT billing_month, zone_name FROM load_config_documents)
), half_hours AS (
    SELECT billing_month, zone_name, generate_subscripts(ends, 1)::INTEGER AS interval_no, unnest(ends) AS interval_end
    FROM months
)
SELECT *, strftime(timezone(zone_name, timezone('UTC', interval_end)), '%Y-%m-%d %H:%M') AS local_label,
       date_diff('minute', interval_end,
           timezone(zone_name, timezone('UTC', interval_end)))::INTEGER AS utc_offset_minutes
FROM half_hours
