-- uses: stage_readings
SELECT feed, coalesce(day, 'all') AS period, count(*) AS true_lines, count(DISTINCT meter_id) AS true_meters,
       count(DISTINCT (meter_id, interval_end)) AS true_readings
FROM (SELECT *, strftime(received_at + INTERVAL 2 HOUR, '%Y-%m-%d') AS day FROM stage_readings)
GROUP BY feed, ROLLUP (day)
