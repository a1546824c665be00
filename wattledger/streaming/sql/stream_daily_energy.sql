-- uses: half_hour_grid, winning_lines
SELECT meter_id, local_day, count(kwh) AS measured, coalesce(sum(kwh), 0) AS total_kwh, 2 * max(kwh) AS peak_kw
FROM winning_lines
JOIN half_hour_grid USING (interval_end)
WHERE feed = 'energy'
GROUP BY ALL
