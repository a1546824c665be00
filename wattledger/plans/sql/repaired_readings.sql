-- uses: screened_readings, weekday_slot_profile
WITH anchored AS (
    SELECT *,
           lag(kwh IGNORE NULLS) OVER series AS earlier, lead(kwh IGNORE NULLS) OVER series AS later,
           row_number() OVER (PARTITION BY billing_month, meter_id, stretch ORDER BY interval_end) AS step,
           count(mean_kwh) OVER (PARTITION BY billing_month, meter_id, stretch) AS profiled
    FROM screened_readings
    LEFT JOIN weekday_slot_profile USING (billing_month, meter_id, weekday, slot_min)
    WINDOW series AS (PARTITION BY billing_month, meter_id ORDER BY interval_end)
), decided AS (
    SELECT *, CASE
        WHEN kwh IS NOT NULL THEN NULL
        WHEN stretch_length <= 2 AND earlier IS NOT NULL AND later IS NOT NULL THEN 'interpolated'
        WHEN stretch_length <= 12 AND profiled = stretch_length THEN 'estimated'
        ELSE 'refused'
    END AS decision
    FROM anchored
)
SELECT billing_month, meter_id, interval_end, feed, source, stretch, decision,
       CASE decision WHEN 'interpolated' THEN earlier + (later - earlier) * step / (stretch_length + 1)
                     WHEN 'estimated' THEN mean_kwh ELSE kwh END AS kwh,
       if(in_run OR decision = 'refused', 'suspect', coalesce(decision, flag)) AS flag
FROM decided
