-- uses: stage_readings
WITH readings AS (
    SELECT feed, billing_month, (epoch_us(min(received_at)) - epoch_us(interval_end)) / 36e8 AS delay,
           if(count(DISTINCT kwh) > 1, (epoch_us(max(received_at)) - epoch_us(interval_end)) / 36e8, NULL) AS revision
    FROM stage_readings
    GROUP BY feed, billing_month, meter_id, interval_end
)
SELECT feed, billing_month, count(*) AS readings, count(*) FILTER (delay > 36) AS late_readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_hours,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_hours,
       count(revision) AS revised_readings, max(revision) AS max_revision_hours
FROM readings
GROUP BY feed, billing_month
