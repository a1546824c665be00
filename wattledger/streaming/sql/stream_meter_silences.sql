-- uses: stage_readings
WITH heard AS (
    SELECT meter_id, interval_end, count(*) AS lines,
           interval_end > lag(interval_end) OVER (PARTITION BY meter_id
               ORDER BY interval_end) + INTERVAL 390 MINUTE AS opens
    FROM stage_readings
    WHERE feed = 'energy'
    GROUP BY meter_id, interval_end
), spells AS (
    SELECT meter_id, min(interval_end) AS first_end, max(interval_end) AS last_end, sum(lines)::BIGINT AS lines
    FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY meter_id ORDER BY interval_end) AS spell FROM heard)
    GROUP BY meter_id, spell
)
SELECT *, date_diff('minute', last_end,
       lead(first_end) OVER (PARTITION BY meter_id ORDER BY first_end)) // 30 - 1 AS silence_after
FROM spells
