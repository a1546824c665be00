-- uses: winning_lines
SELECT meter_id, half_hour_end AS interval_end, count(*) AS quarters, sum(kwh) * if(quarters = 1, 2, 1) AS kwh,
       if(quarters = 1, 'estimated', 'actual') AS flag
FROM winning_lines
WHERE feed = 'power' AND kwh IS NOT NULL
GROUP BY meter_id, half_hour_end
