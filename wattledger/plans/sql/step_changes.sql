-- uses: trusted_site_readings
WITH days AS (
    SELECT meter_id, local_day, sum(kwh) AS kwh, count(*) AS n FROM trusted_site_readings GROUP BY ALL
), candidates AS (
    SELECT d.meter_id, d.local_day AS change_day,
           sum(o.kwh) FILTER (o.local_day < d.local_day) / sum(o.n) FILTER (o.local_day < d.local_day) AS before_kwh,
           sum(o.kwh) FILTER (o.local_day >= d.local_day) / sum(o.n) FILTER (o.local_day >= d.local_day) AS after_kwh,
           greatest(before_kwh, after_kwh) / nullif(least(before_kwh, after_kwh), 0) AS strength
    FROM days d
    JOIN days o ON o.meter_id = d.meter_id AND o.local_day BETWEEN d.local_day - 7 AND d.local_day + 6
    GROUP BY d.meter_id, d.local_day
    HAVING sum(o.n) FILTER (o.local_day < d.local_day) >= 224 AND sum(o.n) FILTER (o.local_day >= d.local_day) >= 224
       AND before_kwh > 0 AND after_kwh > 0 AND strength >= 1.5
), stretches AS (
    SELECT *, change_day - row_number() OVER (PARTITION BY meter_id ORDER BY change_day)::INTEGER AS stretch
    FROM candidates
)
SELECT * EXCLUDE (stretch), count(*) OVER (PARTITION BY meter_id, stretch) AS candidate_days
FROM stretches
QUALIFY row_number() OVER (PARTITION BY meter_id, stretch ORDER BY strength DESC, change_day) = 1
