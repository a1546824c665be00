-- uses: half_hour_grid, winning_lines
WITH present AS (
    SELECT feed, meter_id, interval_end, kwh,
           if(kwh < 0 AND feed = 'generation' OR kwh > cap_kwh, 'suspect', 'actual') AS flag,
           file_name
    FROM winning_lines
    WHERE feed != 'power'
    UNION ALL
    SELECT feed, meter_id, half_hour_end, sum(kwh) * if(count(*) = 1, 2, 1), if(count(*) = 1, 'estimated', 'actual'),
           last(file_name ORDER BY received_at, line_id)
    FROM winning_lines
    WHERE feed = 'power' AND kwh IS NOT NULL
    GROUP BY feed, meter_id, half_hour_end
)
SELECT billing_month, meter_id, interval_end, kwh, coalesce(flag, 'missing') AS flag,
       feed || ':' || file_name AS source, feed
FROM (SELECT DISTINCT feed, billing_month, meter_id FROM winning_lines)
JOIN half_hour_grid USING (billing_month)
LEFT JOIN present USING (feed, meter_id, interval_end)
