-- uses: winning_lines
SELECT meter_id, min(interval_end) AS span_start, max(interval_end) AS span_end, count(*) AS intervals, kwh,
       if(kwh = 0, 'zero_run', 'frozen_reading') AS kind
FROM (
    SELECT *, epoch(interval_end) / 1800 - row_number() OVER (PARTITION BY meter_id, kwh
           ORDER BY interval_end) AS stretch
    FROM winning_lines
    WHERE feed = 'energy' AND kwh IS NOT NULL
)
GROUP BY billing_month, meter_id, kwh, stretch
HAVING count(*) >= 6
