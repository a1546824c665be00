-- uses: settlement_rules, stored_portfolios, half_hour_grid, labelled_lines
WITH walls AS (
    SELECT DISTINCT wall, zone_name FROM labelled_lines, settlement_rules WHERE offset_minutes IS NULL
), local_times AS (
    SELECT wall, timezone('UTC', timezone(zone_name, wall)) AS instant,
           timezone(zone_name, timezone(zone_name, wall)) != wall
               OR timezone(zone_name, timezone(zone_name, wall) - INTERVAL 1 HOUR) = wall
               OR timezone(zone_name, timezone(zone_name, wall) + INTERVAL 1 HOUR) = wall AS ambiguous
    FROM walls
), ended AS (
    SELECT l.*, t.ambiguous, (SELECT min(interval_end) FROM half_hour_grid) AS grid_origin,
           coalesce(l.wall - to_minutes(offset_minutes), t.instant)
               + to_minutes(CASE feed WHEN 'power' THEN 15 WHEN 'generation' THEN plant_shift
                   ELSE 0 END) AS interval_end
    FROM (FROM labelled_lines, settlement_rules) l
    LEFT JOIN local_times t ON t.wall = if(l.offset_minutes IS NULL, l.wall, NULL)
    WHERE feed != 'register'
), placed AS (
    SELECT e.*, g.billing_month, g.interval_end AS half_hour_end, p.capacity_mw * 1000 * 0.5 AS cap_kwh,
           if(feed = 'generation', p.generator_meter, serial) AS meter_id
    FROM ended e
    LEFT JOIN half_hour_grid g
        ON g.interval_end = time_bucket(INTERVAL 30 MINUTE, e.interval_end + INTERVAL 1799 SECOND, e.grid_origin)
    LEFT JOIN stored_portfolios p ON p.portfolio_id = e.folder AND p.billing_month = g.billing_month
)
SELECT feed, line_id, meter_id, billing_month, interval_end, if(feed = 'power', reading * 0.25, reading) AS kwh,
       file_name, received_at, half_hour_end, cap_kwh, label_text, value_text,
       CASE
           WHEN wall IS NULL THEN 'unreadable_label'
           WHEN billing_month IS NULL THEN 'outside_months'
           WHEN ambiguous THEN 'ambiguous_time'
           WHEN coalesce(trim(meter_id, ' '), '') = '' THEN 'no_meter'
           WHEN feed != 'power' AND interval_end != half_hour_end THEN 'off_grid'
       END AS reason
FROM placed
