-- uses: classified_lines, winning_lines
SELECT feed, l.file_name, count(*) AS lines_read,
       count(*) FILTER (l.reason = 'unreadable_label') AS unreadable_label,
       count(*) FILTER (l.reason = 'outside_months') AS outside_months,
       count(*) FILTER (l.reason = 'no_meter') AS no_meter,
       count(*) FILTER (l.reason = 'off_grid') AS off_grid,
       count(*) FILTER (l.reason IS NULL AND w.meter_id IS NULL) AS superseded,
       count(w.meter_id) AS kept,
       count(w.meter_id) FILTER (w.kwh IS NULL) AS kept_null
FROM classified_lines l
LEFT JOIN winning_lines w USING (feed, line_id)
GROUP BY ALL
