-- uses: half_hour_grid
WITH spans AS (
    SELECT meter_id, kwh, epoch(interval_start)::BIGINT AS low, epoch(interval_end)::BIGINT AS high
    FROM {{register_to_intervals: register_lines = register_lines_in_months}}
), parts AS (
    SELECT meter_id, billing_month, interval_end, kwh, high - low AS seconds,
           least(high, epoch(interval_end)::BIGINT) - greatest(low, epoch(interval_end)::BIGINT - 1800) AS shared
    FROM spans
    JOIN half_hour_grid ON low < epoch(interval_end) AND high > epoch(interval_end) - 1800
), summed AS (
    SELECT meter_id, interval_end, sum(kwh * shared / seconds) AS energy, sum(shared) FILTER (kwh IS NOT NULL) AS covered,
           bool_or(seconds = 1800 AND shared = 1800) AS measured
    FROM parts
    GROUP BY ALL
)
SELECT meter_id, interval_end, billing_month, energy * 1800 / covered AS kwh,
       CASE WHEN covered IS NULL THEN 'missing' WHEN measured THEN 'actual' ELSE 'estimated' END AS flag,
       coalesce(covered, 0)::BIGINT AS covered_seconds
FROM (SELECT DISTINCT meter_id, billing_month FROM parts)
JOIN half_hour_grid USING (billing_month)
LEFT JOIN summed USING (meter_id, interval_end)
