-- uses: plant_zero_runs
WITH pairs AS (
    SELECT portfolio_id, span_start, entry_id, cause,
           least(epoch_us(span_end), epoch_us(ended_at))
               - greatest(epoch_us(span_start - INTERVAL 30 MINUTE), epoch_us(started_at)) AS overlap
    FROM plant_zero_runs
    JOIN outage_log USING (portfolio_id)
    WHERE started_at < ended_at
)
SELECT portfolio_id, span_start, billing_month, intervals,
       count(entry_id) OVER (PARTITION BY portfolio_id, span_start) AS entries, entry_id, cause,
       overlap / 6e7 AS overlap_minutes
FROM plant_zero_runs
LEFT JOIN (FROM pairs WHERE overlap > 0) USING (portfolio_id, span_start)
QUALIFY row_number() OVER (PARTITION BY portfolio_id, span_start ORDER BY overlap DESC, entry_id) = 1
